"""Training-data jobs over the tables of one folder; each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import secrets
from forumlens.llm.labelled import held_out
from forumlens.llm.mixing import sampled, sampling_rates, topic
from forumlens.llm.near_duplicates import near_duplicates
from forumlens.llm.neighbours import nearest_neighbours
from forumlens.llm.pieces import Vocabulary, decoded, encoded
from forumlens.llm.quality import fit_quality, quality_score
from forumlens.llm.ranking import search
from forumlens.llm.repeats import without_repeats
from forumlens.llm.sharding import curve_sharded
from forumlens.llm.storage import new_folder, read_table, stored
from forumlens.llm.toxicity import fit_toxicity, toxicity_score
from forumlens.llm.warc import read_warc, write_warc

#: File in the tokenizer folder whose pieces the encoding job uses.
PIECES_FILE = "piece_bpe_32k.model"
#: Score from which a document counts as good; it lets doubtful documents pass.
GOOD_QUALITY = 0.3


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate at which to sample every document for flatter shares of sources, languages and topics.

    ``share_error`` tells how far the shares of a document's values stay from their targets.
    """
    docs = read_table(spark, data_dir, "documents").withColumn("topic", topic(F.col("text"))).withColumn("words", word_count(F.col("text")))
    rated = sampling_rates(docs, ["source", "lang", "topic"], F.col("words"), error_col="share_error")
    return rated.select("doc_id", "source", "lang", "topic", "words", "probability", sampled(F.col("doc_id"), F.col("probability")).alias("sampled"),
                        "share_error")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best BM25 matches among all documents for the whole text of every fiftieth document."""
    docs = read_table(spark, data_dir, "documents")
    return search(docs, docs.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report what the archives hold for each page."""
    folder = new_folder(spark, "archive")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return _scored(docs, toxicity_score(F.col("text"), model), 0.5)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return _scored(docs, quality_score(F.col("text"), model), GOOD_QUALITY)


def cut_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier document holds."""
    return without_repeats(read_table(spark, data_dir, "documents"))


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by pattern and by learned format."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", secrets.secret_spans(F.col("text"), secrets.learn_formats(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"] != secrets.LEARNED)
    return found.select("doc_id", *(count(kind) for kind in secrets.KINDS), F.sha2(line(base), 256).alias("base_sha256"), line(F.col("found")).alias("spans"))


def piece_ids(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them restores its text."""
    vocabulary = Vocabulary(vocabulary_file or default_vocabulary())
    ids = encoded(F.col("text"), vocabulary)
    tokens = read_table(spark, data_dir, "documents").select("doc_id", "text", ids.alias("pieces"))
    restored = decoded(F.col("pieces"), vocabulary) == F.coalesce("text", F.lit(""))
    return tokens.select("doc_id", F.size("pieces").alias("n_pieces"), restored.alias("restored"), "pieces")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are at least 85 % alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shards of equally many documents that are alike in source, language and size.

    ``size`` is the text's length in bytes plus one; a null text has no bytes.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = stored(read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), "sizes")
    return curve_sharded(docs, ["source", "lang", "size"], "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def default_vocabulary() -> str:
    """Path of the piece file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)


def word_count(text: Column) -> Column:
    """Number of words separated by white space; null for a null text."""
    return F.regexp_count(text, F.lit(r"\S+"))


def _scored(docs: DataFrame, score: Column, least: float) -> DataFrame:
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))
