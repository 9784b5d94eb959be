"""CSV with a header, the hand-off format of the analysis, written so that nothing is lost.

Spark's CSV defaults trim blanks on write, keep timestamps to milliseconds
and write doubled quotes its reader splits wrongly; the options below keep
blanks, commas, quotes, line breaks, Unicode, the text ``NA``, the
difference between NULL (nothing) and the empty string (``""``), and
microseconds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.sources.store import put_in_place

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

#: What the reader substitutes for an unquoted empty field (a NULL) before Spark turns it
#: into NULL; it must differ from the quoted empty string, which stays the empty string.
NULL_MARKER = "\u0000null\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "multiLine": "true",
}


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as the export ``name`` below ``folder`` and return its path.

    The path holds only the newest export, whatever tool reads it. The rows are
    written elsewhere first, so a stopped export changes nothing, and an earlier
    export is moved aside, not deleted.
    """
    path = f"{folder.rstrip('/')}/{name}.csv"
    fresh = f"{path}-{uuid.uuid4().hex[:12]}"
    df.write.options(**CSV_OPTIONS).csv(fresh)
    put_in_place(df.sparkSession, fresh, path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str | None = None, integers_from_floats: bool = False) -> DataFrame:
    """Read a CSV file or folder.

    Without a ``schema`` the column types are inferred, which reads the files
    once more; jobs that know their columns should declare them.
    ``integers_from_floats`` accepts integer columns written as ``12.0``, as
    tools that store integers with gaps as floats do: such columns are read
    as decimals and kept when whole, NULL otherwise. It needs a ``schema``.
    """
    if integers_from_floats and schema is None:
        raise ValueError("integers_from_floats needs a schema that says which columns are integers")
    if integers_from_floats:
        return _read_integers_from_floats(spark, path, schema)
    reader = spark.read.schema(schema) if schema else spark.read.option("inferSchema", "true")
    for k, val in CSV_OPTIONS.items():
        if k not in ("emptyValue", "nullValue"):
            reader = reader.option(k, val)
    return reader.option("nullValue", NULL_MARKER).option("emptyValue", "").csv(path)


def _read_integers_from_floats(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    declared = spark.createDataFrame([], schema).schema
    integral = {"bigint", "int", "smallint", "tinyint"}
    loose = ", ".join(
        f"`{f.name}` {'decimal(38,6)' if f.dataType.simpleString() in integral else f.dataType.simpleString()}"
        for f in declared.fields
    )
    raw = read_csv(spark, folder, loose)
    cols = []
    for f in declared.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() in integral:
            c = F.when(c == F.floor(c), c.try_cast(f.dataType.simpleString()))
        cols.append(c.alias(f.name))
    return raw.select(*cols)
