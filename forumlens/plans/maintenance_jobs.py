"""Data-quality, export and refresh jobs, each a function of (spark, data_dir)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.config import output_root, table_path
from forumlens.operators import distribution as dist
from forumlens.operators import features as feat
from forumlens.operators.column_types import column_types
from forumlens.operators.integrity import integrity_report
from forumlens.operators.snapshot import latest_users
from forumlens.plans import distribution_jobs, ingest_jobs, model_jobs, votes_jobs
from forumlens.plans.features_jobs import compute_user_features
from forumlens.sources.csv_io import read_csv, write_csv
from forumlens.sources.store import read_latest, write_table
from forumlens.sources.tables import read_table

#: Posts created before this date make the first stored feature table of the refresh job.
REFRESH_CUTOFF = "2018-01-01"


def forum_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rows breaking each integrity rule of the forum tables (zero counts included)."""
    t = {n: read_table(spark, data_dir, n) for n in ["posts", "users", "votes", "badges"]}
    return integrity_report(t["posts"], t["users"], t["votes"], t["badges"])


def users_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current users exported as CSV with a header and read back with the users schema."""
    current = latest_users(read_table(spark, data_dir, "users"))
    return read_csv(spark, write_csv(current, output_root(spark), "users"), schemas.USERS)


def features_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table as CSV with a header, read back with its schema."""
    path = write_csv(compute_user_features(spark, data_dir), output_root(spark), "user_features")
    return read_csv(spark, path, schemas.FEATURES)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the forum tables as CSV and find each column's type from all its values."""
    found = []
    for name in ("posts", "users", "votes", "badges"):
        table = read_table(spark, data_dir, name)
        path = write_csv(table, f"{output_root(spark)}/untyped", name)
        # The column names come from the header; every value is read as text.
        texts = read_csv(spark, path, ", ".join(f"`{column}` string" for column in table.columns))
        found.append(column_types(texts).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)


def merge_by_key(stored: DataFrame, fresh: DataFrame, key: str = "Id") -> DataFrame:
    """Upsert: fresh rows replace stored rows of the same key, stored keys absent from fresh stay."""
    kept = stored.join(fresh.select(key), key, "left_anti")
    return kept.unionByName(fresh)


def upsert_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store features of older posts, then merge in features of all posts by Id."""
    posts = read_table(spark, data_dir, "posts")
    users = read_table(spark, data_dir, "users")
    path = table_path(spark, "user_features_refreshed")
    older = posts.where(F.col("CreationDate") < F.lit(REFRESH_CUTOFF).cast("timestamp_ntz"))
    write_table(feat.user_features(older, users), path)
    stored = read_latest(spark, path)
    merged = merge_by_key(stored, feat.user_features(posts, users))
    return write_table(merged, path)


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extraction, features, decay, distribution and model: every result written as a table.

    Each result is written as a new committed version, so a rerun after a
    stop writes the same tables. One row per result with its row count.
    """
    def written(name: str, job) -> DataFrame:
        return write_table(job(spark, data_dir), table_path(spark, name))

    def features_and_model() -> tuple[DataFrame, DataFrame]:
        features = model_jobs.stored_features(spark, data_dir)
        model = write_table(model_jobs.run_top_user_model(spark, features), table_path(spark, "top_user_model"))
        return features, model

    # Extraction, decay, distribution and the feature-and-model chain share no
    # intermediate results, so they run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=5) as pool:
        chain = pool.submit(features_and_model)
        others = {
            name: pool.submit(written, name, job)
            for name, job in [
                ("extract_all_dumps", ingest_jobs.extract_all_dumps),
                ("upvote_decay", votes_jobs.upvote_decay),
                ("reputation_histogram", distribution_jobs.reputation_histogram),
                ("reputation_density", distribution_jobs.reputation_density),
            ]
        }
        features, model = chain.result()
        done = {name: f.result() for name, f in others.items()}
    results = {
        "extract_all_dumps": done["extract_all_dumps"],
        "user_features": features,
        "upvote_decay": done["upvote_decay"],
        "reputation_histogram": done["reputation_histogram"],
        "reputation_density": done["reputation_density"],
        "top_user_model": model,
    }
    counts = [df.agg(F.lit(name).alias("output"), F.count("*").alias("rows")) for name, df in results.items()]
    return reduce(DataFrame.unionByName, counts)


#: Rows of each result the full run writes (the decay has six days, the model three metrics,
#: the extraction summary one row per written table).
FULL_ANALYSIS_RUN_SQL = f"""
SELECT 'extract_all_dumps' AS output, CAST(5 AS BIGINT) AS rows
UNION ALL SELECT 'user_features', count(*) FROM ({feat.USER_FEATURES_SQL})
UNION ALL SELECT 'upvote_decay', CAST(6 AS BIGINT)
UNION ALL SELECT 'reputation_histogram', count(*) FROM ({dist.REPUTATION_HISTOGRAM_SQL})
UNION ALL SELECT 'reputation_density', count(*) FROM ({dist.REPUTATION_DENSITY_SQL})
UNION ALL SELECT 'top_user_model', CAST(3 AS BIGINT)
"""
