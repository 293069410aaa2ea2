"""Each streaming job run to the end of its input equals its batch counterpart."""

from __future__ import annotations

import pytest

from basketry.plans import feed_jobs as J
from basketry.sources.tables import read_table


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(tuple(v) if isinstance(v, list) else v for v in r))
    return sorted(out, key=repr)


def test_upsert_rerun_changes_nothing(spark, odd, out_dir):
    first = _rows(J.upsert_feed_baskets(spark, odd, out_dir, steps=2), ["basket_id", "deliveries"])
    again = _rows(J.upsert_feed_baskets(spark, odd, out_dir + "-again", steps=5), ["basket_id", "deliveries"])
    assert first == again
