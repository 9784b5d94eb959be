"""The labelled per-user feature table kept current while posts stream in.

Each micro-batch (1) merges the arriving post versions into a stored table
of current posts, (2) finds the users whose features can have changed: the
old and new owners of the touched posts and the owners of answers to touched
questions, (3) recomputes the features of exactly those users with the batch
job's operators, and (4) replaces their rows in the stored feature table.
Both tables are written as versions numbered by the batch id, so a replayed
batch reuses what it already committed. An answer arriving before its
question is matched when the question arrives, because the question's Id
then marks its answerers as affected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlens import schemas
from forumlens.functions.text import body_metrics, clean_decoded_body
from forumlens.operators import features as feat
from forumlens.operators.snapshot import latest_posts
from forumlens.streaming.common import commit, previous

STATE_SCHEMA = (
    "Id bigint, PostTypeId int, OwnerUserId bigint, ParentId bigint, CreationDate timestamp_ntz, "
    "LastActivityDate timestamp_ntz, Score int, CommentCount int, PostLength bigint, MathRatio double"
)
_STATE_COLUMNS = [c.split(" ")[0] for c in STATE_SCHEMA.split(", ")]


def post_versions(posts: DataFrame) -> DataFrame:
    """Arriving posts reduced to the feature inputs; the body becomes its two metrics here."""
    length, ratio = body_metrics(clean_decoded_body(F.col("Body")))
    return posts.select(*_STATE_COLUMNS[:8], length, ratio)


def merge_versions(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Current posts after ``arriving`` versions: only the touched Ids are re-resolved.

    Untouched rows pass through an anti join on the batch's Ids (small, so
    AQE broadcasts it); the version window runs over the touched rows only.
    """
    touched = arriving.select("Id").distinct()
    untouched = current.join(touched, "Id", "left_anti")
    contenders = current.join(touched, "Id", "left_semi").unionByName(arriving)
    return untouched.unionByName(latest_posts(contenders))


def affected_owners(before: DataFrame, after: DataFrame, touched: DataFrame) -> DataFrame:
    """Owners whose features can change: old and new owners of touched posts, answerers of touched questions."""
    old_rows = before.join(touched, "Id", "left_semi").select("OwnerUserId")
    new_rows = after.join(touched, "Id", "left_semi").select("OwnerUserId")
    parents = touched.select(F.col("Id").alias("ParentId"))
    answerers = (
        after.where(F.col("PostTypeId") == feat.ANSWER).join(parents, "ParentId", "left_semi").select("OwnerUserId")
    )
    return old_rows.unionByName(new_rows).unionByName(answerers).where(F.col("OwnerUserId").isNotNull()).distinct()


def features_of(owners: DataFrame, current: DataFrame, reputation: DataFrame) -> DataFrame:
    """Feature rows of ``owners`` only, from the current posts they need."""
    owned = current.join(owners, "OwnerUserId", "left_semi")
    asked = owned.where(F.col("PostTypeId") == feat.ANSWER).select(F.col("ParentId").alias("Id")).distinct()
    questions = current.where(F.col("PostTypeId") == feat.QUESTION).join(asked, "Id", "left_semi")
    activity = owned.unionByName(questions).dropDuplicates(["Id"]).select(
        "Id", "PostTypeId", "OwnerUserId", "ParentId", "CreationDate", "PostLength", "MathRatio"
    )
    rows = feat.features_from_activity(activity, reputation)
    return rows.join(owners.withColumnRenamed("OwnerUserId", "Id"), "Id", "left_semi")


def start_user_features(posts: DataFrame, reputation: DataFrame, state_table: str, features_table: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps current posts and the labelled feature table up to date."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch feeds the state merge and the affected-owner search; parse it once.
        batch = batch.persist()
        try:
            _apply(spark, batch, batch_id)
        finally:
            batch.unpersist()

    def _apply(spark, batch: DataFrame, batch_id: int) -> None:
        before = previous(spark, state_table, batch_id, STATE_SCHEMA)
        after = commit(merge_versions(before, batch), state_table, batch_id)
        touched = batch.select("Id").distinct()
        owners = affected_owners(before, after, touched).persist()
        try:
            fresh = features_of(owners, after, reputation)
            stored = previous(spark, features_table, batch_id, schemas.FEATURES)
            kept = stored.join(owners.withColumnRenamed("OwnerUserId", "Id"), "Id", "left_anti")
            commit(kept.unionByName(fresh), features_table, batch_id)
        finally:
            owners.unpersist()

    writer = post_versions(posts).writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
