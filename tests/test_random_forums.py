"""Randomly generated forums with every kind of dirt, compared with the expected-result SQL."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from forumlens import schemas
from forumlens.operators import features as feat
from forumlens.operators import votes as v
from forumlens.plans import features_jobs, votes_jobs
from tests.conftest import assert_frames_match, duck_query

BODY_PIECES = ["<p>", "</p>", "word", " ", "$x$", "$", "x²", "é", "\n", '"', "<em>", "a_b", "12"]


def _forum(seed: int):
    # Made-up forum rows: versions, copies, orphans, unknown and missing owners, early answers.
    rnd = random.Random(seed)
    t0 = dt.datetime(2015, 1, 1)
    users, posts, votes = [], [], []
    for uid in range(-1, 25):
        rep = rnd.choice([1, 1, 5, 300, 2579, 2600, 90_000])
        last = t0 + dt.timedelta(days=rnd.randint(0, 900))
        row = (uid, rep, t0, f"user {uid}", last, None, 0, 0, 0, None)
        users.append(row)
        if rnd.random() < 0.2:
            users.append((uid, rep + 10, t0, f"user {uid}", last + dt.timedelta(days=1), None, 1, 0, 0, None))
    ids = list(range(1, 80))
    for pid in ids:
        ptype = rnd.choice([1, 1, 2, 2, 2, 5])
        parent = rnd.choice(ids + [999]) if ptype == 2 else None
        owner = rnd.choice(list(range(-1, 25)) + [77, None])
        created = t0 + dt.timedelta(seconds=rnd.randint(0, 3_000_000))
        body = None if rnd.random() < 0.05 else "".join(rnd.choice(BODY_PIECES) for _ in range(rnd.randint(0, 12)))
        last = created + dt.timedelta(days=rnd.randint(0, 50))
        row = (pid, ptype, None, parent, created, rnd.randint(-3, 20), None, body, owner, last, None, None, None,
               rnd.randint(0, 5), None)
        posts.append(row)
        if rnd.random() < 0.1:
            posts.append(row)
        if rnd.random() < 0.1:
            posts.append(row[:5] + (row[5] + 1,) + row[6:8] + (rnd.choice([owner, None, 3]),
                         last + dt.timedelta(days=2)) + row[10:])
    hot = next((p[0] for p in posts if p[1] == 2), 1)
    for vid in range(1, 400):
        post = hot if rnd.random() < 0.35 else rnd.choice(ids + [555])
        day = t0 + dt.timedelta(days=rnd.randint(-2, 40) + 0)
        row = (vid, post, rnd.choice([2, 2, 2, 3, 1]), None, None, dt.datetime(day.year, day.month, day.day))
        votes.append(row)
        if rnd.random() < 0.05:
            votes.append(row)
    return users, posts, votes


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_forum_matches_sql(spark, scratch_dir, seed):
    users, posts, votes = _forum(seed)
    folder = os.path.join(scratch_dir, f"forum{seed}")
    for name, rows, schema in [("users", users, schemas.USERS), ("posts", posts, schemas.POSTS),
                               ("votes", votes, schemas.VOTES)]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    checks = [
        (features_jobs.compute_user_features(spark, folder), feat.USER_FEATURES_SQL, ["Id"]),
        (features_jobs.merged_user_aggregates(spark, folder), feat.MERGED_USER_AGGREGATES_SQL, ["OwnerUserId"]),
        (features_jobs.post_body_metrics(spark, folder), feat.POST_BODY_METRICS_SQL, ["Id"]),
        (votes_jobs.vote_lag_counts(spark, folder), v.VOTE_LAG_COUNTS_SQL, ["AnswerId"]),
        (votes_jobs.upvote_decay(spark, folder), v.UPVOTE_DECAY_SQL, ["day"]),
    ]
    for df, sql, key in checks:
        assert_frames_match(df, duck_query(sql, folder), key=key)
