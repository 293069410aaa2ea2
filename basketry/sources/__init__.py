"""Sources and sinks: stored tables, raw basket/profile lines and text folders."""
