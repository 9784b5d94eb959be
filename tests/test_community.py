"""Standing in the answer network and near-duplicate questions, against exact solutions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from forumlens import schemas
from forumlens.operators.similar_questions import phrases, question_phrases, similar_sets
from forumlens.operators import communities
from forumlens.operators.standing import link_rank
from tests.conftest import  sf_dir


def solved(links):
    """Scores from the linear equations that they satisfy."""
    users = sorted({user for asker, answerer, _ in links for user in (asker, answerer)})
    place = {user: i for i, user in enumerate(users)}
    flow = np.zeros((len(users), len(users)))
    for asker, answerer, count in links:
        flow[place[answerer], place[asker]] += count
    out = flow.sum(0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / len(users))
    scores = np.linalg.solve(np.eye(len(users)) - 0.85 * flow, np.full(len(users), 0.15 / len(users)))
    return dict(zip(users, scores))


def test_rank_of_slowly_mixing_and_dead_end_networks(spark):
    # Made-up networks: a long chain, two users who answer only each other, and one who answers everybody.
    links = [(i, i + 1, 1) for i in range(30)] + [(100, 101, 3), (101, 100, 1)] + [(i, 200, 2) for i in range(30)]
    got = link_rank(spark.createDataFrame(links, "asker long, answerer long, links long")).collect()
    want = solved(links)
    assert len(got) == len(want)
    assert all(abs(row.score / want[row.OwnerUserId] - 1) < 1e-4 for row in got)
    assert link_rank(spark.createDataFrame([], "asker long, answerer long, links long")).count() == 0


def test_no_similar_pair_is_lost_among_common_members(spark):
    chance = random.Random(11)
    base = [set(chance.sample(range(60), chance.randint(1, 40))) for _ in range(12)]
    sets = []
    for i in range(400):
        members = set(chance.choice(base))
        for _ in range(chance.randint(0, 5)):
            members ^= {chance.randint(0, 60)}
        sets.append((i, sorted(members)))
    want = {(a, b) for a, x in sets for b, y in sets
            if a < b and x and y and 100 * len({*x} & {*y}) >= 80 * len({*x} | {*y})}
    got = similar_sets(spark.createDataFrame(sets, "id long, members array<long>")).collect()
    assert len(got) == len(want) > 1000 and {(row.first_id, row.second_id) for row in got} == want
    by_id = dict(sets)
    for row in got:
        x, y = {*by_id[row.first_id]}, {*by_id[row.second_id]}
        assert row.similarity == len(x & y) / len(x | y)


def test_phrases_ignore_case_and_punctuation(spark):
    texts = ["Let x_1, y be REAL.", "let   x_1 Y... be (real)", "two words", "", None, "a b a b a b"]
    sizes = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select(phrases("text").alias("p")).collect()
    assert sorted(sizes[0].p) == sorted(sizes[1].p) and len(sizes[0].p) == 3
    assert [row.p for row in sizes[2:4]] == [[], []] and not sizes[4].p and len(sizes[5].p) == 2


def test_retention_counts_calendar_months(spark):
    rows = [(1, "2020-01-31 23:59:59"), (1, "2020-02-01 00:00:00"), (1, "2020-02-02 00:00:00"), (2, "2020-01-01 00:00:00"),
            (3, "2021-12-31 00:00:00"), (3, "2023-01-01 00:00:00"), (None, "2019-05-05 00:00:00")]
    posts = spark.createDataFrame(rows, "OwnerUserId long, at string").selectExpr("OwnerUserId", "cast(at as timestamp_ntz) CreationDate")
    got = {(str(r.cohort), r.months_after): (r.cohort_users, r.active_users, r.share) for r in communities.poster_retention(posts).collect()}
    assert got == {("2020-01-01", 0): (2, 2, 1.0), ("2020-01-01", 1): (2, 1, 0.5), ("2021-12-01", 0): (1, 1, 1.0), ("2021-12-01", 13): (1, 1, 1.0)}


def test_lift_of_repeated_foreign_and_same_named_badges(spark):
    users = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 0)], "Id long, top_user int")
    awards = [(1, "a", True), (1, "a", True), (2, "a", True), (1, "a", False), (9, "a", False), (9, "b", False)]
    badges = spark.createDataFrame(awards, "UserId long, Name string, TagBased boolean")
    got = {(r.Name, r.TagBased): (r.holders, r.top_holders, r.lift) for r in communities.badge_top_user_lift(badges, users).collect()}
    assert got == {("a", True): (2, 1, 2.0), ("a", False): (1, 1, 4.0)}
    nobody = communities.badge_top_user_lift(badges, users.withColumn("top_user", users.top_user * 0)).collect()
    assert {(r.top_share, r.lift) for r in nobody} == {(0.0, None)}


def test_open_share_counts_questions_without_an_answer(spark):
    # Made-up posts: answers after 1 hour and before the question, and one question that waits 5 hours in vain.
    rows = [(1, 1, None, 0), (2, 1, None, 1), (3, 1, None, 0), (4, 2, 1, 1), (5, 2, 1, 3), (6, 2, 2, 0), (7, 2, 99, 5)]
    posts = spark.createDataFrame(rows, "Id long, PostTypeId int, ParentId long, hour int").selectExpr(
        "*", "timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, hour) CreationDate")
    got = [tuple(r) for r in communities.first_answer_survival(posts).orderBy("hours").collect()]
    assert got == [(0, 3, 1, pytest.approx(2 / 3)), (1, 2, 1, pytest.approx(1 / 3))]


def test_text_of_answers_is_not_carried_to_compare_questions(spark):
    posts = spark.read.schema(schemas.POSTS).parquet(f"{sf_dir('sf0.001')}/posts.parquet")
    plan = question_phrases(posts)._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Window ["):]
    assert "THEN Body#" in below and "THEN Title#" in below
