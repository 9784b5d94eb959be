"""From raw documents to token ids: filter, de-duplicate, redact, mix and encode a corpus.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import jobs
from forumlens.llm.mixing import sampled, sampling_rates, topic
from forumlens.llm.near_duplicates import near_duplicates
from forumlens.llm.pieces import Vocabulary, encoded
from forumlens.llm.quality import fit_quality, quality_score
from forumlens.llm.secrets import learn_formats, redacted, secret_spans
from forumlens.llm.storage import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= jobs.GOOD_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (similarity of 0.8 or more)."""
    repeated = near_duplicates(docs, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def redacted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    marked = docs.withColumn("__spans", secret_spans(F.col("text"), learn_formats(docs)))
    clean = marked.withColumn("text", redacted(F.col("text"), F.col("__spans")))
    return clean.withColumn("n_chars", F.when(F.size("__spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have flatter shares of all words."""
    rated = sampling_rates(docs.withColumn("__topic", topic(F.col("text"))), ["source", "lang", "__topic"],
                           jobs.word_count(F.col("text")), rate_col="__rate")
    return rated.where(sampled(F.col("doc_id"), F.col("__rate"))).select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn every text into SentencePiece ids."""
    vocabulary = Vocabulary(jobs.default_vocabulary())
    return docs.select("doc_id", "source", "lang", encoded(F.col("text"), vocabulary).alias("pieces"))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("secret scan", redacted_documents),
    ("source mixing", mixed_documents),
    ("piece encoding", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each one's result is stored before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
