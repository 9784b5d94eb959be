"""The versioned table store: newest committed version wins, replays count once."""

from __future__ import annotations

import os

from forumlens.sources import store


def test_versions_replace_without_deleting(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    first = store.write_table(spark.createDataFrame([(1,)], "x long"), path)
    second = store.write_table(spark.createDataFrame([(2,), (3,)], "x long"), path)
    assert [r.x for r in first.collect()] == [1]
    assert sorted(r.x for r in second.collect()) == [2, 3]
    assert sorted(r.x for r in store.read_latest(spark, path).collect()) == [2, 3]
    assert [v.number for v in store.list_versions(spark, path)] == [0, 1]


def test_replayed_batch_counts_once_and_partial_writes_ignored(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    store.write_version(spark.createDataFrame([(1,)], "x long"), path, number=5)
    store.write_version(spark.createDataFrame([(1,)], "x long"), path, number=5)
    assert [r.x for r in store.read_latest(spark, path).collect()] == [1]
    # A version folder without its commit marker, as a stopped job leaves it.
    os.makedirs(os.path.join(path, "v=000000000009-stopped"))
    assert store.latest_version(spark, path).number == 5
    assert store.latest_before(spark, path, 5) is None
    assert store.latest_before(spark, path, 6).number == 5
