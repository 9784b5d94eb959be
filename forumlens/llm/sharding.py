"""Shards cut from a Hilbert curve through several metadata columns.

Rows near each other on the curve are alike in every column at once, so each
file covers a narrow range of all of them and a filter on any one column skips
most files. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.llm.ordering import numbered

#: Every column is cut into 2 ** BITS cells of about equally many rows.
BITS = 5
#: Bytes after the shared beginning of all texts by which text columns are ordered.
_TEXT_BYTES = 6
#: Longest shared beginning that is looked for, in characters.
_PREFIX_CHARS = 200


def curve_sharded(df: DataFrame, dims: list[str], key: str, shards: int, bits: int = BITS) -> DataFrame:
    """Add ``shard`` and ``slot``: runs of the curve through ``dims``, at most one row apart in size.

    ``slot`` counts from 0 within a shard, along the curve. Rows in one cell
    follow each other by ``key``, so a cell that holds a third of all rows is
    cut like any other stretch; repeated keys are ordered arbitrarily. A null
    counts as the smallest value. Columns of ``df`` named ``shard`` or ``slot``
    are replaced. With fewer rows than shards, some shards stay empty.
    """
    rows = df.drop("shard", "slot", "position", "total")
    kept = [F.col(f"`{name}`") for name in rows.columns]
    placed = numbered(rows.select(F.struct(*kept).alias("row"), F.col(f"`{key}`").alias("key"),
                                  hilbert_index(_cells(df, dims, bits), bits).alias("curve")), ["curve", "key"])
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", F.expr(f"int(position * {shards} div total)")).withColumn("slot", F.col("position") - first)
            .select("row.*", "shard", "slot"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write one subfolder of Parquet files per shard, each file a stretch of the curve."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell given by one number below 2 ** ``bits`` per dimension.

    The curve is walked from the coarsest to the finest halving. Each step
    looks up which part of the current cube holds the cell and how the curve
    is turned inside that part.
    """
    dims = len(cells)
    places, turns = (F.lit(table) for table in _curve_tables(dims))

    def step(state: Column, level: Column) -> Column:
        corner = sum((F.getbit(state["cells"][i], level).cast("int") * (1 << i) for i in range(dims)), F.lit(0))
        entry = state["turn"] * (1 << dims) + corner
        return F.struct((state["index"] * (1 << dims) + F.get(places, entry)).alias("index"),
                        F.get(turns, entry).alias("turn"), state["cells"].alias("cells"))

    # The state carries the cells, so that they are computed once a row and not at every step.
    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("turn"),
                     F.array(*(cell.cast("int") for cell in cells)).alias("cells"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, step, lambda state: state["index"])


def _curve_tables(dims: int) -> tuple[list[int], list[int]]:
    """For each turn of the curve and corner of a cube: the corner's place on the curve, and the turn inside it.

    A turn is the corner where the curve enters and the axis along which it
    leaves. Corners follow each other in Gray-code order.
    """
    corners = 1 << dims

    def rotated(value: int, by: int) -> int:
        by %= dims
        return (value << by | value >> (dims - by)) & (corners - 1)

    gray = [i ^ i >> 1 for i in range(corners)]
    places, turns = [], []
    for turn in range(corners * dims):
        enters, axis = divmod(turn, dims)
        for corner in range(corners):
            place = gray.index(rotated(corner ^ enters, -(axis + 1)))
            inner = gray[(place - 1) // 2 * 2] if place else 0
            odd = place if place % 2 else max(place - 1, 0)
            ones = (~odd & (odd + 1)).bit_length() - 1
            places.append(place)
            turns.append((enters ^ rotated(inner, axis + 1)) * dims + (axis + ones + 1) % dims)
    return places, turns


def _cells(df: DataFrame, dims: list[str], bits: int) -> list[Column]:
    """For every column, the number of quantiles of all its values that lie below a row's value."""
    values = [_as_number(df, name) for name in dims]
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    # One short list of numbers per column reaches the driver.
    cuts = df.agg(*(F.percentile_approx(value, steps).alias(f"c{i}") for i, value in enumerate(values))).first()
    return [_below(list(cut or []), F.coalesce(value, F.lit(float("-inf")))) for value, cut in zip(values, cuts)]


def _below(cuts: list[float], value: Column) -> Column:
    """How many cuts lie below the value, which is bound to a variable so that it is computed once and not per cut."""
    cuts = F.lit(cuts).cast("array<double>")
    return F.get(F.transform(F.array(value), lambda v: F.size(F.filter(cuts, lambda cut: cut < v))), 0)


def _as_number(df: DataFrame, name: str) -> Column:
    """The column as a number in the same order; texts by their first bytes after what all of them share."""
    column = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.NumericType, T.BooleanType)):
        return column.cast("double")
    text = column.cast("string")
    head = F.substring(text, 1, _PREFIX_CHARS)
    least, most = (value or "" for value in df.agg(F.min(head), F.max(head)).first())
    shared = next((i for i, (a, b) in enumerate(zip(least, most)) if a != b), min(len(least), len(most)))
    rest = F.substring(F.encode(F.substring(text, shared + 1, _TEXT_BYTES), "utf-8"), 1, _TEXT_BYTES)
    return F.conv(F.rpad(F.hex(rest), 2 * _TEXT_BYTES, "0"), 16, 10).cast("double")
