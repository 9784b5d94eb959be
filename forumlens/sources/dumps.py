"""Parse the site's XML dump files into typed tables.

A dump holds one ``<row … />`` element per line, so it is read as text lines
(which Spark splits across tasks at any size) and every field is pulled out
with built-in regular-expression and map functions.

Posts and votes follow the analysis's line rules: an integer attribute is the
first `` Name="digits" `` with a blank on each side (so ``-1`` and an
attribute right before ``/>`` give NULL) and text is taken still escaped.
Users and badges are read as complete elements whose attributes are decoded,
matched without regard to case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.text import body_metrics, clean_escaped_body
from forumlens.functions.xml import attribute_map
from forumlens.operators.snapshot import latest_by_id

ROW_START = r"^\s*<row\s"
COMPLETE_ROW = r"(?s)^\s*<row\s.*/>\s*$"
DECLARATION_PREFIX = "<?xml"
ROOT_TAG = r"^\s*</?(posts|users|votes|badges)>\s*$"
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

POST_INTEGERS = [
    "Id", "PostTypeId", "Score", "OwnerUserId", "ParentId",
    "AnswerCount", "CommentCount", "FavoriteCount", "AcceptedAnswerId",
]
VOTE_INTEGERS = ["Id", "PostId", "VoteTypeId"]


# --------------------------------------------------------------------------- sources


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of dump files as (file, line_no, value); line numbers are not tracked (NULL)."""
    return spark.read.text(path).select(
        F.input_file_name().alias("file"), F.lit(None).cast("bigint").alias("line_no"), "value"
    )


def read_xml_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every ``row`` element through Spark's XML reader, for dumps whose elements span lines.

    Attribute columns carry a leading underscore in Spark's XML reader; the
    line-based parsers below are preferred because text files split into tasks.
    """
    return (
        spark.read.option("rowTag", "row")
        .option("ignoreSurroundingSpaces", "false")
        .schema(schema)
        .xml(path)
    )


# --------------------------------------------------------------------------- line filters


def row_lines(lines: DataFrame) -> DataFrame:
    """Lines that start, after blanks, with ``<row`` and a blank (cut lines included)."""
    return lines.where(F.col("value").rlike(ROW_START))


def complete_row_lines(lines: DataFrame) -> DataFrame:
    """Lines holding one whole ``<row … />`` element."""
    return lines.where(F.col("value").rlike(COMPLETE_ROW))


def quarantine_lines(lines: DataFrame, source: str) -> DataFrame:
    """Lines that are neither framing (declaration, root tag) nor a complete row."""
    v = F.col("value")
    framing = F.startswith(v, F.lit(DECLARATION_PREFIX)) | v.rlike(ROOT_TAG)
    bad = ~(framing | v.rlike(COMPLETE_ROW))
    return lines.where(bad).select(F.lit(source).alias("source"), "file", "line_no", "value")


# --------------------------------------------------------------------------- field rules


def int_attribute(line: Column, name: str, signed: bool = False) -> Column:
    """First `` Name="digits" `` followed by a blank, as bigint; NULL when absent."""
    digits = "-?[0-9]+" if signed else "[0-9]+"
    text = F.regexp_extract(line, f' {name}="({digits})" ', 1)
    return F.nullif(text, F.lit("")).try_cast("bigint")


def text_attribute(line: Column, name: str) -> Column:
    """Shortest text between `` Name="`` and ``" ``; NULL when absent (empty stays empty).

    One regex scan: the whole match is never empty when the attribute is
    there, and the value is the match without its fixed prefix and suffix.
    """
    prefix = f' {name}="'
    whole = F.regexp_extract(line, f'(?s) {name}="(.*?)" ', 0)
    inner = F.substr(whole, F.lit(len(prefix) + 1), F.length(whole) - len(prefix) - 2)
    return F.when(whole != "", inner)


def as_timestamp(text: Column) -> Column:
    """Text as a zone-less timestamp, NULL when it does not parse."""
    return text.try_cast("timestamp_ntz")


def as_integer(text: Column) -> Column:
    """Signed integer text (blanks around allowed) as bigint, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("bigint"))


def last_token_integer(text: Column) -> Column:
    """The last blank-separated token of the text as an integer, else NULL."""
    token = F.element_at(F.split(F.trim(text), r"\s+"), -1)
    return as_integer(token)


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Rows with at least one non-NULL column (drops framing lines that parse to nothing)."""
    return df.dropna(how="all")


# --------------------------------------------------------------------------- parsers


def without_body(line: Column) -> Column:
    """The line with the body's text blanked, for matching the other attributes.

    An escaped body holds no raw double quote, so no attribute match can lie
    inside it; blanking it once spares every other attribute's regex a scan
    over the (often long) body.
    """
    return F.regexp_replace(line, r'(?s) Body="[^"]*"', ' Body=""')


def parse_posts(lines: DataFrame, signed: bool = False) -> DataFrame:
    """Typed posts with word count and math density of the still-escaped body."""
    v = F.col("value")
    head = F.col("_head")
    parsed = row_lines(lines).select(v, without_body(v).alias("_head")).select(
        as_timestamp(text_attribute(head, "CreationDate")).alias("CreationDate"),
        *[int_attribute(head, n, signed).alias(n) for n in POST_INTEGERS],
        clean_escaped_body(text_attribute(v, "Body")).alias("_body"),
    )
    length, ratio = body_metrics(F.col("_body"))
    return drop_empty_rows(parsed.select(*parsed.columns[:-1], length, ratio))


def parse_votes(lines: DataFrame) -> DataFrame:
    """Typed votes from vote dump lines; framing and all-NULL lines dropped."""
    v = F.col("value")
    parsed = row_lines(lines).select(
        as_timestamp(text_attribute(v, "CreationDate")).alias("CreationDate"),
        *[int_attribute(v, n).alias(n) for n in VOTE_INTEGERS],
    )
    return drop_empty_rows(parsed)


def _attributes(lines: DataFrame) -> DataFrame:
    return complete_row_lines(lines).select(attribute_map(F.col("value"), lower_names=True).alias("a"))


def parse_users(lines: DataFrame) -> DataFrame:
    """Typed users from complete user row elements, names matched without regard to case."""
    a = F.col("a")
    return _attributes(lines).select(
        as_integer(a["id"]).alias("Id"),
        as_integer(a["reputation"]).alias("Reputation"),
        as_timestamp(a["creationdate"]).alias("CreationDate"),
        a["displayname"].alias("DisplayName"),
        as_integer(a["views"]).alias("Views"),
        as_integer(a["upvotes"]).alias("UpVotes"),
        as_integer(a["downvotes"]).alias("DownVotes"),
        as_integer(a["accountid"]).alias("AccountId"),
    )


def parse_badges(lines: DataFrame) -> DataFrame:
    """Typed badges from complete badge row elements, names matched without regard to case."""
    a = F.col("a")
    return _attributes(lines).select(
        as_integer(a["id"]).alias("Id"),
        as_integer(a["userid"]).alias("UserId"),
        a["name"].alias("Name"),
        as_timestamp(a["date"]).alias("Date"),
        last_token_integer(a["class"]).alias("Class"),
    )


def row_attributes(lines: DataFrame) -> DataFrame:
    """Each complete row element as (file, line_no, attrs) with names exactly as written."""
    return complete_row_lines(lines).select(
        "file", "line_no", attribute_map(F.col("value")).alias("attrs")
    )


def one_row_per_id(df: DataFrame, order: list[str]) -> DataFrame:
    """Exact repeats removed, NULL Ids dropped and one row kept per Id (a fixed pick)."""
    clean = df.where(F.col("Id").isNotNull()).distinct()
    return latest_by_id(clean, order)


# --------------------------------------------------------------------------- SQL of the expected result
# DuckDB SQL over the line tables; tests compare the parsers with it.

DUMP_ROW_LINES_SQL = r"""
SELECT file, line_no, value FROM post_lines WHERE regexp_matches(value, '^\s*<row\s')
"""


def _int_sql(name: str, signed: bool = False) -> str:
    digits = "-?[0-9]+" if signed else "[0-9]+"
    return f"""TRY_CAST(nullif(regexp_extract(value, ' {name}="({digits})" ', 1), '') AS BIGINT) AS {name}"""


def _text_sql(name: str) -> str:
    return (f"""CASE WHEN regexp_matches(value, '(?s) {name}="(.*?)" ')
                THEN regexp_extract(value, '(?s) {name}="(.*?)" ', 1) END""")


_ESCAPED_CLEAN = (
    "replace(replace(replace(replace(replace({0}, '&lt;', ''), 'p&gt;', ''), '&gt;', ''), "
    "'&#xA;', ''), '&quot;', '')"
)


def _posts_sql(signed: bool) -> str:
    ints = ",\n       ".join(_int_sql(n, signed) for n in POST_INTEGERS)
    return rf"""
WITH parsed AS (
  SELECT TRY_CAST({_text_sql('CreationDate')} AS TIMESTAMP) AS CreationDate,
       {ints},
       {_ESCAPED_CLEAN.format(_text_sql('Body'))} AS c
  FROM post_lines WHERE regexp_matches(value, '^\s*<row\s')),
m AS (
  SELECT * EXCLUDE (c), CAST(len(regexp_extract_all(c, '[\p{{L}}\p{{N}}_]+')) AS BIGINT) AS PostLength, c
  FROM parsed)
SELECT * EXCLUDE (c),
       CASE WHEN PostLength > 0
            THEN length(array_to_string(regexp_extract_all(c, '\$([^$]*)\$', 1), '')) / PostLength END
         AS MathRatio
FROM m
WHERE NOT (CreationDate IS NULL AND Id IS NULL AND PostTypeId IS NULL AND Score IS NULL
           AND OwnerUserId IS NULL AND ParentId IS NULL AND AnswerCount IS NULL
           AND CommentCount IS NULL AND FavoriteCount IS NULL AND AcceptedAnswerId IS NULL
           AND PostLength IS NULL)
"""


INGEST_POSTS_SQL = _posts_sql(False)
INGEST_POSTS_SIGNED_SQL = _posts_sql(True)

INGEST_VOTES_SQL = rf"""
SELECT * FROM (
  SELECT TRY_CAST({_text_sql('CreationDate')} AS TIMESTAMP) AS CreationDate,
         {", ".join(_int_sql(n) for n in VOTE_INTEGERS)}
  FROM vote_lines WHERE regexp_matches(value, '^\s*<row\s'))
WHERE NOT (CreationDate IS NULL AND Id IS NULL AND PostId IS NULL AND VoteTypeId IS NULL)
"""

QUARANTINE_SQL = "\nUNION ALL\n".join(
    rf"""SELECT '{t}' AS source, file, line_no, value FROM {t}
WHERE NOT (starts_with(value, '<?xml')
           OR regexp_matches(value, '^\s*</?(posts|users|votes|badges)>\s*$')
           OR regexp_matches(value, '(?s)^\s*<row\s.*/>\s*$'))"""
    for t in ["post_lines", "user_lines", "vote_lines", "badge_lines"]
)
