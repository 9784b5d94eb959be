"""The corpus pipeline from raw documents to piece ids, on real tables with odd rows and on an empty table."""

from pyspark.sql import functions as F

import corpus_pipeline
from forumlens.llm.storage import read_table
from tests.conftest import sf_dir


def written(docs, labels, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_columns_and_narrow_the_corpus(spark, scratch_dir):
    docs, labels = (read_table(spark, sf_dir("sf0.001"), name) for name in ("documents", "labels"))
    odd = docs.limit(4).withColumn("doc_id", F.when(F.monotonically_increasing_id() % 2 == 0, F.lit(None)).otherwise(F.col("doc_id"))).withColumn(
        "text", F.when(F.col("doc_id").isNull(), F.lit(None)).otherwise(F.lit("")))
    nulls = docs.limit(1).select([F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])
    folder = written(docs.unionByName(odd).unionByName(nulls).withColumn("probability", F.lit("a column of the caller")), labels, scratch_dir)
    kept = read_table(spark, folder, "documents")
    columns, before = kept.columns, kept.count()
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, folder)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == columns
            assert kept.where("probability <> 'a column of the caller'").count() == 0
            kept = corpus_pipeline.stored(kept)
        after = kept.count()
        assert 0 < after <= before
        before = after
    assert kept.where("size(pieces) > 0").count() > 0


def test_empty_table(spark, scratch_dir):
    docs, labels = (read_table(spark, sf_dir("sf0.001"), name).limit(0) for name in ("documents", "labels"))
    assert corpus_pipeline.run(spark, written(docs, labels, scratch_dir)).count() == 0
