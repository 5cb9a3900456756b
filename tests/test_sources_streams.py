"""Readers on hand-written files, the bootstrap helper, and streams that restart from their checkpoint."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from quillstat.operators.resampling import weighted_quantile
from quillstat.streaming import feeds as S


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_weighted_quantile_matches_numpy():
    rng = np.random.default_rng(0)
    vals = np.sort(rng.integers(0, 20, size=50).astype(float))
    uniq, counts = np.unique(vals, return_counts=True)
    for q in [0.0, 0.1, 0.5, 0.9, 1.0]:
        assert weighted_quantile(uniq, counts, q) == pytest.approx(np.quantile(vals, q))


def _arrivals(folder, frames):
    os.makedirs(folder, exist_ok=True)
    for i, pdf in enumerate(frames):
        pdf.to_parquet(os.path.join(folder, f"arrival-{i:03d}.parquet"), index=False)


def _feed_frame(rows):
    pdf = pd.DataFrame(rows, columns=["item_id", "feed_id", "seq", "value", "arrived_at"])
    pdf["arrived_at"] = pd.to_datetime(pdf["arrived_at"]).astype("datetime64[us]")
    return pdf


def test_stream_restart_neither_loses_nor_double_counts(spark, tmp_path):
    first = _feed_frame([(1, 1, 1, 5.0, "2026-01-01"), (2, 1, 2, -3.0, "2026-01-02"), (3, 2, 1, 0.0, "2026-01-02")])
    # Item 2 is re-sent in the second arrival; item 5 is the end-of-input sentinel.
    second = _feed_frame([(2, 1, 2, -3.0, "2026-01-02"), (4, 1, 3, 60.0, "2026-01-03"),
                          (5, 2, 2, -999.0, "2026-01-03"), (6, 2, 3, None, "2026-01-04")])
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _arrivals(src, [first])
    S.start_running_summary(spark, src, sink, ckpt)
    _arrivals(src + "_b", [second])
    os.rename(os.path.join(src + "_b", "arrival-000.parquet"), os.path.join(src, "arrival-001.parquet"))
    S.start_running_summary(spark, src, sink, ckpt)
    got = {r["feed_id"]: tuple(r)[1:] for r in S.running_summary_state(spark, sink).collect()}
    assert got == {1: (3, 62.0, 2, 1, 0), 2: (1, 0.0, 0, 0, 1)}


def test_stream_batches_keep_open_batch_across_restart(spark, tmp_path):
    first = _feed_frame([(1, 1, 1, 60.0, "2026-01-01"), (2, 1, 2, 30.0, "2026-01-02")])
    second = _feed_frame([(3, 1, 3, 20.0, "2026-01-03"), (4, 1, 4, 150.0, "2026-01-04"), (5, 1, 0, 10.0, "2026-01-05")])
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _arrivals(src, [first])
    S.start_capacity_batches(spark, src, sink, ckpt)
    _arrivals(src + "_b", [second])
    os.rename(os.path.join(src + "_b", "arrival-000.parquet"), os.path.join(src, "arrival-001.parquet"))
    S.start_capacity_batches(spark, src, sink, ckpt)
    got = sorted(tuple(r) for r in S.capacity_batches_state(spark, sink).collect())
    assert got == [(1, 1, 2, 90.0, False), (1, 2, 1, 20.0, False), (1, 3, 1, 150.0, False), (1, 4, 1, 10.0, True)]
    assert [r["item_id"] for r in S.late_items(spark, sink).collect()] == [5]


def test_stream_state_is_read_from_uris(spark, tmp_path):
    sink = (tmp_path / "sink").as_uri()
    assert S.running_summary_state(spark, sink).collect() == []
    row = spark.createDataFrame([(1, 2, 3.0, 2, 0, 0, 0)], S.SUMMARY_SCHEMA + ", batch_id bigint")
    row.write.parquet(sink + "/batch=0")
    assert [tuple(r)[:3] for r in S.running_summary_state(spark, sink).collect()] == [(1, 2, 3.0)]
