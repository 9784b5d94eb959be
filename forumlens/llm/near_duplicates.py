"""Near-duplicate documents by bottom-k sketches, confirmed on whole shingle sets.

1. One hash function maps each document's distinct word shingles to numbers;
   the k smallest are its sketch. Documents with equal sets are one class.
2. Inverted lists of the retained values show which of them other classes
   retain too. A class whose sketch has more unshared values than a similar
   pair can have is alone.
3. What is left is linked along its rarest shared values into families. They
   may join too much but separate no similar pair.
4. Large families are formed again from whole shingle sets, which leaves out
   documents that only have a passage in common with others.
5. Whole shingle sets are compared within families. A large family is split into
   blocks: all are compared with the first block, which connects most near
   copies, and then only what is not connected yet is compared with the rest.
   The confirmed links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.components import connected_components
from forumlens.llm.storage import stored
from forumlens.llm.words import shingle_sets

#: Retained values per document.
SKETCH_SIZE = 32
#: Chance at which the sketches of a pair that is just similar enough may differ too much for it to be compared.
MISSED = 1e-12
#: Shingles and documents that are compared in one task; a larger family is split into blocks.
BLOCK_SHINGLES = 500_000
BLOCK_DOCUMENTS = 1_000
#: A shingle starts at a word, and words with their space take two bytes or more; about six are usual.
BYTES_PER_SHINGLE = 6


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 85, width: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set of ``width``-word shingles), ``component_id`` (smallest id reachable over
    links, its own included) and ``kept`` (it is that smallest one).

    Null texts, empty texts and texts without words have an empty set and link
    with nothing. Rows with a null id link with nothing either, have a null
    ``component_id`` and are kept. Rows that repeat an id are one document. Other
    columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(docs, width), "sketches")
    same_set = ["n_shingles", "set_hash", "set_sum"]
    classes = stored(sketches.where("n_shingles > 0 and doc_id is not null")
                     .groupBy(*same_set).agg(F.min("doc_id").alias("class_id")), "classes")
    families = _families(sketches.join(classes, F.col("doc_id") == F.col("class_id"), "left_semi"), percent)
    links = _confirmed_links(docs, families, percent, width)
    groups = connected_components(links).select(F.col("node").alias("class_id"), "component")
    labels = classes.join(groups, "class_id", "left").select(
        *same_set, F.least("class_id", "component").alias("group_id"))
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id"))
    return sketches.join(labels, same_set, "left").select(
        "doc_id", "n_shingles", group.alias("component_id"), F.coalesce(group == F.col("doc_id"), F.lit(True)).alias("kept"))


def _sketches(docs: DataFrame, width: int, kept: int | None = SKETCH_SIZE) -> DataFrame:
    """Per document the size of its shingle set, two fingerprints of the set and its ``kept`` smallest values (None: all)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, mixes, sums, values = [], [], [], []
            for found in shingle_sets(batch.column("text"), width):
                sizes.append(len(found))
                mixes.append(int(np.bitwise_xor.reduce(found * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)) if len(found) else 0)
                sums.append(int(np.sum(found, dtype=np.uint64).view(np.int64)))
                values.append(found[:kept].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(mixes, pa.int64()),
                 pa.array(sums, pa.int64()), pa.array(values, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_hash", "set_sum", "sketch"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, set_hash long, set_sum long, sketch array<long>")


def _unshared_limit(percent: int) -> Column:
    """Most values of a sketch that a document similar enough may lack.

    Exact for sets that the sketch holds whole: a partner lacks either values
    that it does not have, or also values that its own sketch has no room for.
    Both together are at most the values of the union beyond the sketch size.
    For larger sets the number is binomial, and a similar pair exceeds the limit
    with a chance of less than ``MISSED``.
    """
    share = 1 - percent / 100
    chances = [comb(SKETCH_SIZE, n) * share ** n * (1 - share) ** (SKETCH_SIZE - n) for n in range(SKETCH_SIZE + 1)]
    limit = next(n for n in range(SKETCH_SIZE + 1) if sum(chances[n + 1:]) < MISSED)
    size = F.col("n_shingles")
    whole = F.greatest(F.floor(size * (100 - percent) / 100), F.floor(100 * size / percent) - SKETCH_SIZE)
    return F.when(size <= SKETCH_SIZE, whole).otherwise(limit).cast("int")


def _families(sketches: DataFrame, percent: int, whole: bool = False) -> DataFrame:
    """``(doc_id, family)`` of the documents that may have a partner; partners are in one family.

    With ``whole``, the sketches hold all values of their sets.

    In any order of all values, two similar sets have a common value among the
    first (unshared limit + 1) of each. Taking rare values first keeps a passage
    that many documents share from joining them.
    """
    held = F.col("n_shingles") if whole else F.least("n_shingles", F.lit(SKETCH_SIZE))
    limit = F.floor(held * (100 - percent) / 100) if whole else _unshared_limit(percent)
    postings = _sharing(sketches, limit).select("doc_id", "n_shingles", F.explode("sketch").alias("value"))
    lists = postings.groupBy("value").agg(F.count("*").alias("size")).where("size > 1")
    rare_first = F.sort_array(F.collect_list(F.struct(F.floor(F.log2("size")).alias("rarity"), "value")))
    spare = (limit - held + F.size("shared")).cast("int")
    candidates = (postings.join(lists, "value").groupBy("doc_id", "n_shingles").agg(rare_first.alias("shared"))
                  .withColumn("spare", spare).where("spare >= 0")
                  .select("doc_id", F.explode(F.slice("shared", F.lit(1), F.col("spare") + 1)).alias("item"))
                  .select("doc_id", F.col("item.value").alias("value")))
    candidates = stored(candidates, "candidates")
    leaders = candidates.groupBy("value").agg(F.min("doc_id").alias("leader"))
    edges = candidates.join(leaders, "value").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    return connected_components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def _sharing(sketches: DataFrame, limit: Column) -> DataFrame:
    """The sketches with at most ``limit`` values that no other sketch has.

    Only these are looked up in the inverted lists. The others have no partner.
    """
    owner = ["doc_id", "set_hash"]  # an id may repeat with another text
    alone = (sketches.select(*owner, F.explode("sketch").alias("value"))
             .groupBy("value").agg(F.count("*").alias("size"), *(F.min(c).alias(c) for c in owner)).where("size = 1")
             .groupBy(*owner).agg(F.count("*").alias("alone")))
    return stored(sketches.join(alone, owner, "left").where(F.coalesce("alone", F.lit(0)) <= limit).select(sketches.columns), "sharing")


def _split_families(texts: DataFrame, percent: int, width: int) -> DataFrame:
    """``texts`` with its large families split into smaller ones that still separate no similar pair.

    Sketches let a document stay whose values others share in part, and such
    documents join ever larger families as a corpus grows. Of a whole set, all
    but ``100 - percent`` percent must be shared.
    """
    large = stored(texts.groupBy("family").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_DOCUMENTS).select("family"), "large")
    if large.isEmpty():
        return texts
    again = texts.join(F.broadcast(large), "family", "left_semi")
    finer = _families(_sketches(again.select("doc_id", "text"), width, None), percent, whole=True)
    split = again.drop("family").join(finer.hint("merge"), "doc_id").select(texts.columns)
    return stored(texts.join(F.broadcast(large), "family", "left_anti").select(texts.columns).unionAll(split), "families")


def _confirmed_links(docs: DataFrame, families: DataFrame, percent: int, width: int) -> DataFrame:
    """Edges ``(a, b)`` that connect exactly the documents of a family that similarity links connect."""
    # Families grow with the corpus, so they are never broadcast, whatever their size.
    texts = stored(docs.join(families.hint("merge"), "doc_id").withColumn("bytes", F.octet_length("text")), "families")
    texts = _split_families(texts, percent, width)
    texts = texts.join(_blocks(texts, "family"), "family")
    total, most = texts.agg(F.sum("bytes") / BYTES_PER_SHINGLE, F.max("blocks")).first()
    packs = int((total or 0) // BLOCK_SHINGLES) + 1
    small = texts.where("blocks = 1").select(
        "doc_id", "text", "family", F.pmod(F.xxhash64("family"), F.lit(packs)).alias("pack"), F.lit(-1).alias("low"), F.lit(-1).alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        ids, family = table.column("doc_id").to_numpy(), table.column("family").to_numpy()
        sets = list(shingle_sets(table.column("text"), width))
        order = np.argsort(family, kind="stable")
        cuts = np.flatnonzero(np.diff(family[order])) + 1
        found = [(ids[rows], ids[rows[_groups([sets[r] for r in rows], percent)]]) for rows in np.split(order, cuts)]
        a, b = (np.concatenate(x) for x in zip(*found))
        return pa.table({"a": a[a != b], "b": b[a != b]})

    def compared(placed: DataFrame) -> DataFrame:
        return placed.groupBy("pack", "low", "high").applyInArrow(compare, "a long, b long")

    if (most or 1) == 1:
        return compared(small)
    large = texts.where("blocks > 1").withColumn("block", _block("blocks"))
    first = F.when(F.col("block") == 0, F.sequence(F.lit(1), F.col("blocks") - 1)).otherwise(F.array(F.lit(0)))
    links = stored(compared(small.unionAll(_paired(large, first))), "links")
    return links.unionAll(compared(_unconnected(large, links)))


def _blocks(texts: DataFrame, *keys: str) -> DataFrame:
    """Number of ``blocks`` that the texts of each key are compared in."""
    return texts.groupBy(*keys).agg(F.ceil(F.greatest(
        F.sum("bytes") / BYTES_PER_SHINGLE / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS, F.lit(1))).cast("int").alias("blocks"))


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")


def _paired(texts: DataFrame, others: Column) -> DataFrame:
    """One row per text and block that its own ``block`` is compared with."""
    return texts.withColumn("other", F.explode(others)).select(
        "doc_id", "text", "family", F.col("family").alias("pack"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _unconnected(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of blocks with all pairs of texts of a family that ``links`` do not connect.

    The largest connected group of a family is not compared with itself, so a
    family that is connected as a whole has no pairs.
    """
    groups = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    grouped = stored(texts.select("doc_id", "family", "bytes").join(groups, "doc_id", "left")
                     .withColumn("component", F.coalesce("component", "doc_id")), "grouped")
    main = (grouped.groupBy("family", "component").agg(F.count("*").alias("n"))
            .groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("groups"))
            .where("groups > 1"))
    rest = F.col("component") != F.col("main")
    parts = grouped.join(main, "family").withColumn("rest", rest)
    counts = _blocks(parts, "family", "rest").groupBy("family").agg(
        F.max(F.when(F.col("rest"), F.col("blocks"))).alias("rest_blocks"), F.max(F.when(~F.col("rest"), F.col("blocks"))).alias("main_blocks"))
    placed = parts.join(counts, "family").select(
        "doc_id", "rest", "rest_blocks", "main_blocks",
        F.when(F.col("rest"), _block("rest_blocks")).otherwise(F.col("rest_blocks") + _block("main_blocks")).alias("block")).distinct()
    others = F.sequence(F.lit(0), F.col("rest_blocks") - 1 + F.when(F.col("rest"), F.col("main_blocks")).otherwise(0))
    return _paired(texts.drop("block").join(placed.hint("merge"), "doc_id"), F.filter(others, lambda x: x != F.col("block")))


def _groups(sets: list[np.ndarray], percent: int, columns: int = 4096) -> np.ndarray:
    """For each set the first set that it is connected with over similar pairs, itself if none."""
    sizes = np.array([len(s) for s in sets], np.float64)
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1
    keep = counts[inverse] > 1
    rows, cols = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))[keep], column[inverse][keep]
    order = np.argsort(cols, kind="stable")
    rows, cols = rows[order], cols[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int((counts > 1).sum()), columns):
        a, b = np.searchsorted(cols, [first, first + columns])
        has = np.zeros((len(sets), min(columns, int(cols[b - 1]) - first + 1)), np.float32)
        has[rows[a:b], cols[a:b] - first] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    label = np.arange(len(sets))
    np.fill_diagonal(linked, True)
    while True:
        lower = np.where(linked, label[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower
