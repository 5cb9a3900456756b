"""Ordered per-key operators against plain Python loops, including odd rows (ties, nulls, one-item keys)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstat.operators import ordered as O


def _feed_rows(seed=0, keys=6, n=400):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        key = int(rng.integers(0, keys)) if i > 0 else 99
        seq = int(rng.integers(0, 60))
        value = float(np.round(rng.exponential(12.0), 2))
        rows.append((i, key, seq, value))
    rows.append((n, 77, 5, 250.0))  # a single item above every cap
    return rows


def _ordered(rows):
    out = {}
    for item, key, seq, value in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        out.setdefault(key, []).append((item, value))
    return out


@pytest.fixture
def feed(spark):
    rows = _feed_rows()
    return rows, spark.createDataFrame(rows, "item long, key long, seq long, value double")


def test_running_total_blocks(feed):
    rows, df = feed
    got = O.running_total(df, "value", ["seq", "item"], "key", block_span=7).toPandas().set_index("item")
    for key, items in _ordered(rows).items():
        total = 0.0
        for pos, (item, value) in enumerate(items, start=1):
            total += value
            assert got.loc[item, "position"] == pos
            assert got.loc[item, "running_total"] == pytest.approx(total)


def test_budget_prefix_and_greedy(feed):
    rows, df = feed
    prefix = {r["key"]: r for r in O.budget_prefix(df, "value", 50.0, ["seq", "item"], "key", block_span=5).collect()}
    greedy = {r["key"]: r for r in O.budget_greedy(df.repartition(3), "value", 50.0, ["seq", "item"], "key").collect()}
    for key, items in _ordered(rows).items():
        total, taken, stopped = 0.0, 0, False
        for _, v in items:
            if total + v <= 50.0:
                total += v
                taken += 1
            else:
                stopped = True
                break
        assert prefix[key]["n_taken"] == taken and prefix[key]["stopped"] == stopped
        assert prefix[key]["total"] == pytest.approx(total)
        gt, gn, gs = 0.0, 0, 0
        for _, v in items:
            if gt + v <= 50.0:
                gt, gn = gt + v, gn + 1
            else:
                gs += 1
        assert (greedy[key]["n_taken"], greedy[key]["n_skipped"]) == (gn, gs)
        assert greedy[key]["total"] == pytest.approx(gt)
        assert greedy[key]["n_taken"] >= prefix[key]["n_taken"]


def test_next_fit(feed):
    rows, df = feed
    got = O.next_fit_batches(df.repartition(4), "value", 100.0, ["seq", "item"], "key").toPandas()
    for key, items in _ordered(rows).items():
        batches = []
        for _, v in items:
            if batches and batches[-1][1] + v <= 100.0:
                batches[-1] = (batches[-1][0] + 1, batches[-1][1] + v)
            else:
                batches.append((1, v))
        mine = got[got["key"] == key].sort_values("batch_no")
        assert list(mine["n_items"]) == [b[0] for b in batches]
        assert np.allclose(mine["total"], [b[1] for b in batches])
        if max(v for _, v in items) <= 100.0:
            # The lower bound ceil(sum / cap) only binds when every item fits a batch.
            assert len(mine) >= int(np.ceil(sum(v for _, v in items) / 100.0))


def test_sentinel(spark):
    rows = [(1, 1, 1, 5.0), (2, 1, 2, None), (3, 1, 3, -999.0), (4, 1, 4, 7.0), (5, 2, 1, 2.0), (6, 3, 1, None)]
    df = spark.createDataFrame(rows, "item long, key long, seq long, value double")
    got = {r["key"]: r for r in O.take_until_sentinel(df, "value", F.col("value") == -999, ["seq", "item"],
                                                       "key").collect()}
    assert (got[1]["n_items"], got[1]["total"], got[1]["sentinel_seen"]) == (1, 5.0, True)
    assert (got[2]["n_items"], got[2]["total"], got[2]["sentinel_seen"]) == (1, 2.0, False)
    assert (got[3]["n_items"], got[3]["total"], got[3]["sentinel_seen"]) == (0, 0.0, False)
