"""Column types found from all values of a text table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"

#: Types in the order in which they are tried, with what a value must fulfil; ``string`` takes the rest.
_FITS = {
    "bigint": lambda v: v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull(),
    "double": lambda v: v.rlike(_DECIMAL),
    "timestamp_ntz": lambda v: v.rlike(_MOMENT) & v.try_cast("timestamp_ntz").isNotNull(),
    "boolean": lambda v: F.lower(v).isin("true", "false"),
}


def column_types(table: DataFrame) -> DataFrame:
    """For every text column the first type that all its values fit.

    Types are tried in the order bigint, double, timestamp_ntz, boolean, string.
    Null and empty values have no say, and a column with no others is string.
    Returns column_name, position (from 1), type, rows and missing (null or empty
    values). All columns are judged in one pass that counts misfits map-side.
    """
    counts = [F.count("*").alias("rows")]
    for i, name in enumerate(table.columns):
        value = F.nullif(F.col(f"`{name}`"), F.lit(""))
        counts.append(F.struct(F.count(value).alias("values"), *(
            F.count_if(value.isNotNull() & ~fits(value)).alias(kind) for kind, fits in _FITS.items())).alias(f"c{i}"))
    reports = [F.struct(F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"), _first_fit(F.col(f"c{i}")).alias("type"),
                        "rows", (F.col("rows") - F.col(f"c{i}.values")).alias("missing")) for i, name in enumerate(table.columns)]
    return table.agg(*counts).select(F.inline(F.array(*reports)))


def _first_fit(misfits: Column) -> Column:
    kinds = [(misfits["values"] > 0) & (misfits[kind] == 0) for kind in _FITS]
    return reduce(lambda rest, pair: F.when(pair[1], pair[0]).otherwise(rest), reversed(list(zip(_FITS, kinds))), F.lit("string"))
