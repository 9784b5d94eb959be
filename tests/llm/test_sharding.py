"""Shards along a Hilbert curve: the curve itself, even cuts and narrow ranges per file."""

import zlib

import pytest
from pyspark.sql import functions as F

from forumlens.llm import jobs
from forumlens.llm.sharding import curve_sharded, hilbert_index, write_shards


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 2), (4, 2)])
def test_curve_visits_every_cell_once_by_single_steps(spark, dims, bits):
    cells = [F.shiftright("id", bits * i) % (1 << bits) for i in range(dims)]
    table = spark.range(1 << dims * bits).select(*(cell.alias(f"x{i}") for i, cell in enumerate(cells)))
    walk = sorted(table.select(hilbert_index([F.col(name) for name in table.columns], bits).alias("place"), "*").collect())
    assert [row[0] for row in walk] == list(range(1 << dims * bits))
    assert all(sum(abs(a - b) for a, b in zip(one[1:], two[1:])) == 1 for one, two in zip(walk, walk[1:]))


def test_shards_differ_by_one_row_with_hot_cells_nulls_and_clashing_names(spark):
    rows = [(i, "hot" if i % 2 else None, float(i % 7), "kept", -1) for i in range(1003)]
    table = spark.createDataFrame(rows, "id long, source string, size double, curve string, shard int")
    got = curve_sharded(table, ["source", "size"], "id", 10).collect()
    assert sorted(row.id for row in got) == list(range(1003))
    assert {row.curve for row in got} == {"kept"}
    for shard in range(10):
        slots = sorted(row.slot for row in got if row.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (100, 101)


def test_few_rows_and_no_rows(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id long, source string")
    assert sorted(row.slot for row in curve_sharded(table, ["source"], "id", 5).collect()) == [0, 0, 0]
    assert curve_sharded(table.limit(0), ["source"], "id", 5).count() == 0


def test_each_file_covers_a_narrow_range_of_every_column(spark, scratch_dir):
    table = spark.range(4096).select("id", (F.col("id") % 64).alias("x"), F.format_string("site-%02d", F.floor(F.col("id") / 64)).alias("y"))
    write_shards(curve_sharded(table, ["x", "y"], "id", 16), f"{scratch_dir}/shards")
    spans = spark.read.parquet(f"{scratch_dir}/shards").groupBy("shard").agg(
        F.max("x") - F.min("x") + 1, F.countDistinct("y")).collect()
    assert len(spans) == 16
    assert all(x <= 17 and y <= 17 for _, x, y in spans)


def test_sharded_documents_report_bytes_and_checksums(spark, scratch_dir):
    texts = ["ü!", None, "", "ü!"]
    table = spark.createDataFrame([(i, text, "en", None, 5) for i, text in enumerate(texts)],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    got = {row.doc_id: row for row in jobs.sharded_documents(spark, scratch_dir, 2).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert (got[i].size, got[i].text_crc32, got[i].law, got[i].grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
    assert sorted((row.shard, row.slot) for row in got.values()) == [(0, 0), (0, 1), (1, 0), (1, 1)]
