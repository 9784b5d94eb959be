"""Word count and math density of post bodies.

Both metrics are defined on a lightly cleaned body: markup fragments are
deleted in a fixed order without inserting spaces, so tag names other than
``p`` survive as words and words on either side of a line break fuse. That
is deliberate: the feature job's numbers depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Fragments deleted, in this order, from a decoded HTML body.
DECODED_BODY_TRASH = ["<", "p>", ">", "\n", '"']

#: Fragments deleted, in this order, from a body still XML-escaped as in a dump file.
ESCAPED_BODY_TRASH = ["&lt;", "p&gt;", "&gt;", "&#xA;", "&quot;"]

#: A word: a maximal run of Unicode letters, Unicode numbers (superscripts too) and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

#: A math span: from one dollar sign to the next; the text between them is captured.
MATH_SPAN_PATTERN = r"\$([^$]*)\$"


def _delete_all(body: Column, fragments: list[str]) -> Column:
    out = body
    for fragment in fragments:
        out = F.replace(out, F.lit(fragment), F.lit(""))
    return out


def clean_decoded_body(body: Column) -> Column:
    """A decoded HTML body with the markup fragments deleted in order."""
    return _delete_all(body, DECODED_BODY_TRASH)


def clean_escaped_body(body: Column) -> Column:
    """A still-escaped dump body with the escaped markup fragments deleted in order."""
    return _delete_all(body, ESCAPED_BODY_TRASH)


def word_count(cleaned: Column) -> Column:
    """Number of words; NULL for a NULL body."""
    return F.regexp_count(cleaned, F.lit(WORD_PATTERN)).cast("bigint")


def math_characters(cleaned: Column) -> Column:
    """Code points strictly inside ``$…$`` pairs; an unpaired last ``$`` adds nothing."""
    spans = F.regexp_extract_all(cleaned, F.lit(MATH_SPAN_PATTERN), 1)
    return F.length(F.array_join(spans, ""))


def math_ratio(cleaned: Column, words: Column) -> Column:
    """Math characters per word, NULL when there is no word (so no division by zero)."""
    return F.when(words > 0, math_characters(cleaned).cast("double") / words)


def body_metrics(cleaned: Column) -> tuple[Column, Column]:
    """``PostLength`` and ``MathRatio`` columns of a cleaned body."""
    words = word_count(cleaned)
    return words.alias("PostLength"), math_ratio(cleaned, words).alias("MathRatio")
