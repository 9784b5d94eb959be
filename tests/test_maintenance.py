"""Integrity counts, snapshots, CSV round trips and the feature refresh."""

from __future__ import annotations

import os

import pytest

from forumlens.operators import features as feat
from forumlens.operators import integrity, snapshot
from forumlens.plans import features_jobs, maintenance_jobs
from tests.conftest import assert_frames_match, duck_query, sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_integrity_matches_sql(spark, scale):
    folder = sf_dir(scale)
    got = maintenance_jobs.forum_integrity_report(spark, folder)
    assert_frames_match(got, duck_query(integrity.FORUM_INTEGRITY_REPORT_SQL, folder), key=["check"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshots_match_sql(spark, scale):
    folder = sf_dir(scale)
    assert_frames_match(features_jobs.posts_latest_snapshot(spark, folder),
                        duck_query(snapshot.CURRENT_POSTS_SQL, folder), key=["Id"])
    assert_frames_match(features_jobs.users_latest_snapshot(spark, folder),
                        duck_query(snapshot.CURRENT_USERS_SQL, folder), key=["Id"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_users_csv_round_trip_is_exact(spark, scale):
    folder = sf_dir(scale)
    back = maintenance_jobs.users_csv_round_trip(spark, folder)
    want = features_jobs.users_latest_snapshot(spark, folder)
    assert back.schema.simpleString() == want.schema.simpleString()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_csv_keeps_awkward_text(spark, scratch_dir):
    from forumlens.sources.csv_io import read_csv, write_csv

    # Made-up names with blanks, quotes, commas, line breaks, NA, empty text and NULL.
    rows = [(1, "  padded  "), (2, 'say "hi", ok'), (3, "line\nbreak"), (4, "NA"), (5, ""), (6, None), (7, "ß漢")]
    df = spark.createDataFrame(rows, "Id long, DisplayName string")
    for earlier in (df.union(df), df):
        path = write_csv(earlier, scratch_dir, "names")
    back = sorted(read_csv(spark, path, "Id long, DisplayName string").collect())
    assert [tuple(r) for r in back] == rows
    # Any other tool finds the newest export only.
    assert spark.read.option("header", "true").option("multiLine", "true").option("recursiveFileLookup", "true").csv(path).count() == len(rows)
    earlier = [name for name in os.listdir(scratch_dir) if "replaced" in name]
    assert len(earlier) == 1 and len(os.listdir(scratch_dir)) == 2


def test_types_fit_all_values(spark):
    from forumlens.operators.column_types import column_types

    # Made-up columns, each with the type that its values allow.
    columns = {
        "bigint": ["1", "-5", "+7", None, "9223372036854775807"], "double": ["1", "2.5", "", "-1e3", "9223372036854775808"],
        "timestamp_ntz": ["2020-01-02T03:04:05.678901", None, "", "2020-02-29T00:00:00", None], "boolean": ["true", "FALSE", None, "True", ""],
        "string": ["1", "NA", None, "2", "3"], "string ": [None, "", None, "", None], "string  ": ["2021-02-29T00:00:00", "2020-01-01T00:00:00", None, None, None]}
    table = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{name}` string" for name in columns))
    got = column_types(table).collect()
    assert [(row.type, row.position) for row in got] == [(name.strip(), i + 1) for i, name in enumerate(columns)]
    assert [(row.rows, row.missing) for row in got] == [(5, sum(not value for value in values)) for values in columns.values()]
    assert {row.type for row in column_types(table.limit(0)).collect()} == {"string"}


def test_exported_tables_keep_their_types(spark):
    folder = sf_dir("odd")
    got = {(row.table_name, row.column_name): row for row in maintenance_jobs.csv_type_inference(spark, folder).collect()}
    kinds = {"int": "bigint"}
    for name in ("posts", "users", "votes", "badges"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        rows = table.count()
        for i, (column, kind) in enumerate(table.dtypes):
            row = got.pop((name, column))
            assert (row.type, row.position, row.rows) == (kinds.get(kind, kind), i + 1, rows)
            empty = f"`{column}` is null" + (f" or `{column}` = ''" if kind == "string" else "")
            assert row.missing == table.where(empty).count()
    assert not got


def test_features_csv_export_is_exact(spark):
    folder = sf_dir("sf0.01")
    back = maintenance_jobs.features_csv_export(spark, folder)
    want = features_jobs.compute_user_features(spark, folder)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_upsert_equals_full_rebuild(spark):
    folder = sf_dir("sf0.01")
    merged = maintenance_jobs.upsert_user_features(spark, folder)
    assert_frames_match(merged, duck_query(feat.USER_FEATURES_SQL, folder), key=["Id"])


def test_distinct_rows_per_id_is_exact_under_hash_ties(spark):
    # Rows 1a and 1b differ only in which column is NULL, which the row hashes do not tell apart.
    rows = [
        (1, None, 5), (1, 5, None),
        (2, 7, 7), (2, 7, 7), (2, 7, 7),
        (3, 1, 1), (3, 1, 2),
        (4, None, None),
    ]
    df = spark.createDataFrame(rows, "Id long, a long, b long")
    got = {r.Id: (r.rows, r.distinct_rows) for r in integrity.distinct_rows_per_id(df).collect()}
    assert got == {1: (2, 2), 2: (3, 1), 3: (2, 2), 4: (1, 1)}


def test_csv_with_integers_written_as_floats(spark, scratch_dir):
    from forumlens.sources.csv_io import read_csv

    # A made-up export in the style of float-typed integer columns with gaps.
    with open(f"{scratch_dir}/users.csv", "w", encoding="utf-8") as f:
        f.write("Id,Reputation,DisplayName\n1.0,2579.0,Ann\n2.0,,Bo\n3.0,12.5,Cy\n")
    got = read_csv(spark, scratch_dir, "Id bigint, Reputation bigint, DisplayName string", integers_from_floats=True)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2579, "Ann"), (2, None, "Bo"), (3, None, "Cy")]
    plain = read_csv(spark, scratch_dir, "Id bigint, Reputation bigint, DisplayName string")
    assert [r.Id for r in plain.collect()] == [None, None, None]


def test_full_run_row_counts_match_sql(spark):
    folder = sf_dir("sf0.01")
    assert_frames_match(maintenance_jobs.full_analysis_run(spark, folder),
                        duck_query(maintenance_jobs.FULL_ANALYSIS_RUN_SQL, folder), key=["output"])


def test_merge_by_key_updates_inserts_and_keeps(spark):
    stored = spark.createDataFrame([(1, "old"), (2, "old"), (99, "only stored")], "Id long, v string")
    fresh = spark.createDataFrame([(1, "new"), (3, "inserted")], "Id long, v string")
    merged = {r.Id: r.v for r in maintenance_jobs.merge_by_key(stored, fresh).collect()}
    assert merged == {1: "new", 2: "old", 3: "inserted", 99: "only stored"}


def test_read_csv_infers_types_without_a_schema(spark, scratch_dir):
    from forumlens.sources.csv_io import read_csv

    with open(f"{scratch_dir}/t.csv", "w") as f:
        f.write('Id,Share,Name\n1,0.5,Ann\n2,,""\n3,1.5,\n')
    got = read_csv(spark, f"{scratch_dir}/t.csv")
    assert [t for _, t in got.dtypes] == ["int", "double", "string"]
    assert [tuple(r) for r in got.orderBy("Id").collect()] == [(1, 0.5, "Ann"), (2, None, ""), (3, 1.5, None)]
