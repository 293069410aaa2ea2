"""Jobs: whole workflows over the stored tables, each returning a DataFrame."""
