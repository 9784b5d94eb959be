"""Streaming jobs: ordered file arrival, a stop part way, a restart, and the batch result at the end."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from forumlens.operators import features as feat
from forumlens.operators import votes as v
from forumlens.plans import streaming_jobs as jobs
from forumlens.sources import dumps
from forumlens.streaming import version_state
from forumlens.streaming.activity import ACTIVITY_COUNTS_SQL
from tests.conftest import assert_frames_match, duck_query, sf_dir


def _chunks(src: str, dest: str, name: str, parts: int, which: list[int]) -> None:
    """Copy slices of a table, in file order, as separate files that a stream picks up."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    for i in which:
        pq.write_table(table.slice(i * size, size), os.path.join(dest, f"{name}-{i:03d}.parquet"))


def _whole(src_folder: str, dest: str, name: str) -> None:
    pq.write_table(pq.read_table(os.path.join(src_folder, f"{name}.parquet")), os.path.join(dest, f"{name}.parquet"))


def _expected(sql: str, folder: str):
    return duck_query(sql, folder)


@pytest.mark.parametrize("scale", ["odd"])
def test_activity_counts_survive_restart(spark, scratch_dir, scale):
    src = sf_dir(scale)
    _chunks(f"{src}/posts.parquet", scratch_dir, "posts", 4, [0, 1])
    jobs.run_user_activity_counts(spark, scratch_dir, max_files_per_trigger=1)
    _chunks(f"{src}/posts.parquet", scratch_dir, "posts", 4, [2, 3])
    got = jobs.run_user_activity_counts(spark, scratch_dir, max_files_per_trigger=1)
    again = jobs.run_user_activity_counts(spark, scratch_dir, max_files_per_trigger=1)
    want = _expected(ACTIVITY_COUNTS_SQL, src)
    assert_frames_match(got, want, key=["OwnerUserId"])
    assert_frames_match(again, want, key=["OwnerUserId"])


def test_user_features_stream_equals_batch(spark, scratch_dir):
    src = sf_dir("odd")
    _whole(src, scratch_dir, "users")
    _chunks(f"{src}/posts.parquet", scratch_dir, "posts", 5, [0, 1, 2])
    jobs.run_user_features(spark, scratch_dir, max_files_per_trigger=1)
    _chunks(f"{src}/posts.parquet", scratch_dir, "posts", 5, [3, 4])
    got = jobs.run_user_features(spark, scratch_dir, max_files_per_trigger=1)
    assert_frames_match(got, _expected(feat.USER_FEATURES_SQL, src), key=["Id"])


def test_vote_streams_count_late_and_repeated_votes_once(spark, scratch_dir):
    src = sf_dir("odd")
    _whole(src, scratch_dir, "posts")
    _chunks(f"{src}/votes.parquet", scratch_dir, "votes", 6, [0, 1, 2])
    jobs.run_vote_lag_counts(spark, scratch_dir, max_files_per_trigger=2)
    _chunks(f"{src}/votes.parquet", scratch_dir, "votes", 6, [3, 4, 5])
    got = jobs.run_vote_lag_counts(spark, scratch_dir, max_files_per_trigger=2)
    assert_frames_match(got, _expected(v.VOTE_LAG_COUNTS_SQL, src), key=["AnswerId"])
    decay = jobs.stream_upvote_decay(spark, scratch_dir)
    assert_frames_match(decay, _expected(v.UPVOTE_DECAY_SQL, src), key=["day"])


def test_weekly_lists_change_with_late_votes(spark, scratch_dir):
    src = sf_dir("odd")
    _whole(src, scratch_dir, "posts")
    for parts in ([0, 1, 2], [3, 4], [5]):
        _chunks(f"{src}/votes.parquet", scratch_dir, "votes", 6, parts)
        got = jobs.run_weekly_top_posts(spark, scratch_dir, max_files_per_trigger=1)
    assert_frames_match(got, _expected(v.WEEKLY_TOP_POSTS_SQL, src), key=["week", "position"])


def test_votes_before_their_post_count_once_it_arrives(spark, scratch_dir):
    src = sf_dir("sf0.001")
    _whole(src, scratch_dir, "votes")
    posts = pq.read_table(f"{src}/posts.parquet")
    path = os.path.join(scratch_dir, "posts.parquet")
    for seen in (posts.slice(posts.num_rows // 2), posts):
        pq.write_table(seen, path)
        spark.catalog.refreshByPath(path)
        lags = jobs.run_vote_lag_counts(spark, scratch_dir)
        lists = jobs.run_weekly_top_posts(spark, scratch_dir)
        assert_frames_match(lags, _expected(v.VOTE_LAG_COUNTS_SQL, scratch_dir), key=["AnswerId"])
        assert_frames_match(lists, _expected(v.WEEKLY_TOP_POSTS_SQL, scratch_dir), key=["week", "position"])


def test_a_batch_writes_only_its_own_counts(spark, scratch_dir):
    from forumlens.streaming.sums import add_changes, merge_changes, read_sums

    schema, path = "k long, n long", f"{scratch_dir}/sums"
    rows = [[(k, 1) for k in range(100)], [(5, 2)], [(5, 2)]]
    for batch_id, changes in zip((0, 1, 1), rows):
        folder = add_changes(spark.createDataFrame(changes, schema), path, batch_id)
    assert spark.read.parquet(folder).count() == 1
    for _ in range(2):
        got = {row.k: row.n for row in read_sums(spark, path, schema, ["k"]).collect()}
        assert got == {k: 3 if k == 5 else 1 for k in range(100)}
        merge_changes(spark, path, schema, ["k"])


def test_post_dump_stream_in_any_file_order(spark, scratch_dir):
    src = sf_dir("sf0.01")
    _chunks(f"{src}/post_lines.parquet", scratch_dir, "post_lines", 3, [2])
    jobs.run_post_dump_ingest(spark, scratch_dir)
    _chunks(f"{src}/post_lines.parquet", scratch_dir, "post_lines", 3, [0, 1])
    jobs.run_post_dump_ingest(spark, scratch_dir)
    got = jobs.run_post_dump_ingest(spark, scratch_dir)
    assert_frames_match(got, _expected(dumps.INGEST_POSTS_SQL, src))


def _post(id_, type_, parent, owner, created, body="<p>a b</p>"):
    from datetime import datetime

    t = datetime.fromisoformat(created)
    return (id_, type_, None, parent, t, 1, None, body, owner, t, None, None, None, 0, None)


def test_answer_before_its_question_is_matched_later(spark, scratch_dir):
    from forumlens import schemas

    # Made-up posts: the answer (and a later version of it) arrives before its question.
    users = spark.createDataFrame(
        [(1, 3000, None, "asker", None, None, 0, 0, 0, None), (2, 10, None, "answerer", None, None, 0, 0, 0, None)],
        "Id long, Reputation int, CreationDate timestamp_ntz, DisplayName string, "
        "LastAccessDate timestamp_ntz, Location string, Views int, UpVotes int, DownVotes int, AccountId long",
    )
    _single_file(users, os.path.join(scratch_dir, "users.parquet"))
    batches = [
        [_post(20, 2, 10, 2, "2020-01-01 12:00:00")],
        [_post(10, 1, None, 1, "2020-01-01 10:00:00")],
    ]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schemas.POSTS)
        _single_file(df, os.path.join(scratch_dir, f"posts-{i:03d}.parquet"))
        got = {r.Id: r for r in jobs.run_user_features(spark, scratch_dir).collect()}
    assert got[2].Answer_Counts == 1 and got[2].Average_Response_Time == 7200.0
    assert got[2].Average_OP_Reputation == 3000.0
    assert got[1].Question_Counts == 1 and got[1].Answer_Counts == 0


def _single_file(df, path: str) -> None:
    """Write a small frame as one Parquet file at ``path`` (Spark writes a folder; copy its part)."""
    import glob
    import shutil
    import tempfile

    folder = tempfile.mkdtemp(prefix="forumlens-part-")
    df.coalesce(1).write.parquet(folder + "/t")
    shutil.copy(glob.glob(folder + "/t/part-*.parquet")[0], path)


def test_stream_reads_a_table_folder(spark, scratch_dir):
    src = sf_dir("sf0.01")
    os.makedirs(os.path.join(scratch_dir, "post_lines"))
    _chunks(f"{src}/post_lines.parquet", os.path.join(scratch_dir, "post_lines"), "part", 2, [0, 1])
    got = jobs.run_post_dump_ingest(spark, scratch_dir)
    assert_frames_match(got, _expected(dumps.INGEST_POSTS_SQL, src))


def test_a_block_of_posts_is_tracked_in_one_call():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def changes(*rows):
        frame = pd.DataFrame(rows, columns=version_state.COLUMNS)
        out = list(version_state.track_versions((0,), iter([frame]), state))
        return {tuple(map(int, r)) for part in out for r in part.itertuples(index=False) if any(r[1:])}

    state, none = State(), version_state.MISSING
    assert changes((1, 5, 0, 0, 1, 7, none), (2, 5, 0, 0, 2, 7, 1), (3, 5, 0, 0, 2, none, 1), (2, 4, 9, 9, 2, 8, 1)) == {(7, 1, 1)}
    assert changes((2, 5, 0, 0, 2, 7, 1), (1, 4, 0, 0, 1, 9, none)) == set()  # a repeat and an older version
    assert changes((2, 6, 0, 0, 2, 8, 1), (4, 1, 0, 0, 1, 8, none)) == {(7, -1, 0), (8, 1, 1)}
