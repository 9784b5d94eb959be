"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector to the cell of a grid over random projections. A near
vector most likely lies in the query's cell or one beside it. For every cell
the chance of that follows from the query's place in its own cell and the usual
distance of a neighbour. Each table's cells are visited in that order until
their chances add up, candidates of all tables are merged, and exact distances
rank them. Queries whose neighbours turn out to lie farther away than usual are
searched again on wider grids.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.storage import stored
from forumlens.llm.words import mixed

TABLES = 4
PROJECTIONS = 8
#: Chance that at least one table finds a neighbour at the usual distance.
SUCCESS = 0.96
#: Vectors, lowest hashes first, from which the usual distance is estimated.
SAMPLE = 2_048
#: Each wider grid is made for distances larger by this factor.
WIDER = 1.5
#: Index entries that one task compares.
BLOCK_ROWS = 50_000
_CELLS_KEPT = 1_024
_MOVES = np.arange(-2, 3)


class Grids:
    """Random projections of all tables; the cell width follows the usual neighbour distance."""

    def __init__(self, dimensions: int, distance: float):
        random = np.random.default_rng(17)
        self.distance, self.width = distance, 2 * distance
        self.directions = random.normal(size=(TABLES, dimensions, PROJECTIONS))
        self.offsets = random.uniform(0, 1, (TABLES, PROJECTIONS))

    def places(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Projections in units of the cell width."""
        return vectors @ self.directions[table] / self.width + self.offsets[table]

    def bucket(self, cells: np.ndarray, table: int) -> np.ndarray:
        """A 64-bit number for each cell of a table."""
        number = np.full(cells.shape[:-1], table + 1, np.uint64)
        for i in range(PROJECTIONS):
            number = mixed(number + cells[..., i].astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        return number.view(np.int64)

    def probes(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """For each query the buckets to visit, likeliest first."""
        places = self.places(vectors, table)
        cells = np.floor(places)
        inside = (places - cells) * self.width
        edges = (np.arange(-2, 4) * self.width - inside[..., None]) / self.distance
        below = 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(edges / math.sqrt(2)))
        chances = np.diff(below, axis=-1)
        rows = len(vectors)
        total, moves = np.ones((rows, 1)), np.zeros((rows, 1, 0), np.int64)
        for i in range(PROJECTIONS):
            total = (total[:, :, None] * chances[:, i][:, None, :]).reshape(rows, -1)
            step = np.broadcast_to(np.tile(_MOVES, moves.shape[1])[None, :, None], (rows, total.shape[1], 1))
            moves = np.concatenate([np.repeat(moves, len(_MOVES), axis=1), step], axis=2)
            order = np.argsort(-total, axis=1, kind="stable")[:, :_CELLS_KEPT]
            total, moves = np.take_along_axis(total, order, 1), np.take_along_axis(moves, order[..., None], 1)
        enough = 1 - (1 - SUCCESS) ** (1 / TABLES)
        visited = np.cumsum(total, axis=1) - total < enough
        buckets = self.bucket(cells.astype(np.int64)[:, None] + moves, table)
        return [b[v] for b, v in zip(buckets, visited)]


def nearest_neighbours(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows found for every row of ``vectors`` that ``queries`` holds for.

    Returns ``query_id, rank, vec_id, score``: the Euclidean distance of the
    original vectors in double precision, nearest first, ties by smaller id. A
    query gets fewer rows only if there are fewer candidates. Rows with a null
    id take no part, nor do vectors that are null, all zero, of an unusual
    length, or hold nulls or non-finite numbers.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(queries, F.lit(False)).alias("asks"))
            .where(F.col("vec_id").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0)))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    rows = rows.where(F.size("vector") == lengths["n"])
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    grids = Grids(lengths["n"], _usual_distance(np.array([r.vector for r in sample]), k))
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest others.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    singles = rows.select("vec_id", "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    asked = stored(rows.where("asks").select("vec_id", "vector"), "asked")
    placed = lambda table, on, probe: table.select("vec_id", "vector", F.explode(_buckets(F.col("vector"), on, probe)).alias("bucket"))
    found = first = stored(_compare(stored(placed(singles, grids, False), "index"), placed(asked, grids, True), k), "found")
    # A query whose buckets held too few candidates is compared with every vector.
    enough = min(k, lengths["count"] - 1)
    short = asked.join(first.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= enough), "vec_id", "left_anti")
    if enough and short.head(1):
        everywhere = F.lit(0).cast("long").alias("bucket")
        found = found.union(_compare(rows.select("vec_id", "vector", everywhere), short.select("vec_id", "vector", everywhere), k)).distinct()
    # The k-th distance found is no less than the true one, so a grid made for it finds the neighbours that the first one missed.
    reach = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.sort_array(F.collect_list("score")).alias("scores")).where(
        F.size("scores") >= max(enough, 1)).select("vec_id", F.get("scores", F.lit(max(enough, 1) - 1)).alias("reach"))
    far = stored(reach.where(F.col("reach") > grids.distance).select(
        "vec_id", F.ceil(F.log(F.col("reach") / grids.distance) / math.log(WIDER)).cast("int").alias("step")), "far")
    for step in sorted(r.step for r in far.select("step").distinct().collect()):
        wide = Grids(lengths["n"], grids.distance * WIDER ** step)
        again = asked.join(far.where(F.col("step") == step), "vec_id", "left_semi")
        found = found.union(_compare(placed(singles, wide, False), placed(again, wide, True), k)).distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _usual_distance(sample: np.ndarray, k: int) -> float:
    """Median distance to the ``k``-th neighbour within the sample, which is no less than within all rows."""
    squares = (sample ** 2).sum(1)
    distances = np.sort(squares[:, None] + squares[None, :] - 2 * sample @ sample.T, axis=1)[:, min(k, len(sample) - 1)]
    # Where most rows have exact copies, the mean length keeps the cells from shrinking to nothing.
    return float(np.sqrt(max(np.median(distances), 1e-4 * squares.mean())))


def _buckets(vector: Column, grids: Grids, probe: bool) -> Column:
    """Per vector its bucket in every table, or all buckets to visit."""

    @F.arrow_udf("array<bigint>")
    def hashed(column: pa.Array) -> pa.Array:
        matrix = column.flatten().to_numpy().reshape(len(column), -1)
        out: list[list[np.ndarray]] = [[] for _ in range(len(column))]
        for first in range(0, len(column) if len(matrix) else 0, 256):
            part = matrix[first:first + 256]
            for table in range(TABLES):
                found = grids.probes(part, table) if probe else grids.bucket(np.floor(grids.places(part, table)), table)[:, None]
                for i, buckets in enumerate(found):
                    out[first + i].append(buckets)
        return pa.array([np.concatenate(o) for o in out], pa.list_(pa.int64()))

    return hashed(vector)


def _compare(index: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score`` of the nearest entries that a query meets in each part of the index.

    A part holds whole buckets, and where one bucket is too large, a share of
    each bucket's entries; queries then visit all shares.
    """
    sizes = index.groupBy("bucket").count().agg(F.sum("count").alias("all"), F.max("count").alias("largest")).first()
    shares = (sizes["largest"] or 0) // BLOCK_ROWS + 1
    parts = (sizes["all"] or 0) // (shares * BLOCK_ROWS) + 1
    part = F.pmod("bucket", F.lit(parts)).alias("part")
    entries = index.select("vec_id", "vector", "bucket", part, F.pmod(F.xxhash64("vec_id"), F.lit(shares)).alias("share"))
    visits = (probes.groupBy("vec_id", part).agg(F.first("vector").alias("vector"), F.collect_list("bucket").alias("buckets"))
              .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long")))))

    def meet(entries: pa.Table, visits: pa.Table) -> pa.Table:
        out = []
        if len(entries) and len(visits):
            ids, buckets = entries.column("vec_id").to_numpy(), entries.column("bucket").to_numpy()
            order = np.argsort(buckets, kind="stable")
            ids, buckets = ids[order], buckets[order]
            matrix = entries.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]
            squares = (matrix ** 2).sum(1)
            for query, vector, visited in zip(*(visits.column(c) for c in ("vec_id", "vector", "buckets"))):
                query, vector = query.as_py(), vector.values.to_numpy()
                visited = np.sort(visited.values.to_numpy())
                near = np.flatnonzero((visited[np.minimum(np.searchsorted(visited, buckets), len(visited) - 1)] == buckets) & (ids != query))
                near = near[np.unique(ids[near], return_index=True)[1]]
                rough = squares[near] - 2 * matrix[near] @ vector
                if len(near) > k:
                    near = near[rough <= np.partition(rough, k - 1)[k - 1] + 1e-9 * (1 + squares[near].max())]
                exact = np.sqrt(((matrix[near] - vector) ** 2).sum(1))
                best = np.lexsort((ids[near], exact))[:k]
                out.append((np.full(len(best), query), ids[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return (entries.groupBy("part", "share").cogroup(visits.groupBy("part", "share"))
            .applyInArrow(meet, "query_id long, vec_id long, score double").distinct())
