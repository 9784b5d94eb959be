"""Streams over tables stored as folders, stopped before their last commit and resumed by a new application."""

from __future__ import annotations

import os

import pytest

from forumlens.plans import streaming_jobs
from tests.conftest import sf_dir

JOBS = ["stream_post_dump_ingest", "stream_user_activity_counts", "stream_user_features", "stream_vote_lag_counts",
        "stream_upvote_decay", "stream_weekly_top_posts"]


@pytest.mark.parametrize("job", JOBS)
def test_resumed_stream_keeps_its_result(spark, scratch_dir, job):
    data = os.path.join(scratch_dir, "data")
    for table in ("posts", "users", "votes", "post_lines"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{table}.parquet").repartition(2).write.parquet(f"{data}/{table}.parquet")
    before = spark.conf.get("spark.forumlens.output.dir")
    spark.conf.set("spark.forumlens.output.dir", os.path.join(scratch_dir, "tables"))
    try:
        run = lambda: sorted(map(str, getattr(streaming_jobs, job)(spark, data).collect()))
        first = run()
        assert first
        # A stop between the sink's write and the stream's own commit leaves the last batch without its entry.
        for folder, _, files in os.walk(os.path.join(scratch_dir, "tables")):
            if os.path.basename(folder) == "commits":
                last = max((f for f in files if f.isdigit()), key=int)
                os.remove(os.path.join(folder, last))
                os.remove(os.path.join(folder, f".{last}.crc"))
        spark.sparkContext.setCheckpointDir(os.path.join(scratch_dir, "other-application"))
        assert run() == first
    finally:
        spark.conf.set("spark.forumlens.output.dir", before)
