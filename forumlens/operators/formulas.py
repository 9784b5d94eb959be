"""An index of the formulas in post bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.operators.snapshot import POST_TIE_BREAKERS, POST_VERSION_ORDER, latest_posts

_BLANK = r"\p{IsWhite_Space}"
#: From the left: a displayed formula or a lone ``$$``, else an inline formula or a lone ``$``.
#: An inline formula neither begins nor ends with white space, which rules out most prices.
_FORMULA = rf"(?s)\$\$(?:.*?\$\$)?|\$(?:(?!{_BLANK})[^$]++(?<!{_BLANK})\$)?"


def formulas(body: Column) -> Column:
    """Texts of all formulas in ``body`` in their order, without white space; null for a null body.

    A sign that opens no formula is ordinary text, and empty formulas are left out.
    """
    found = F.regexp_extract_all(body, F.lit(_FORMULA), F.lit(0))

    def inner(match: Column) -> Column:
        signs = F.when(match.startswith("$$"), 2).otherwise(1)
        return F.regexp_replace(F.substring(match, signs + 1, F.length(match) - 2 * signs), _BLANK, "")

    return F.filter(F.transform(found, inner), lambda formula: formula != "")


def formula_index(posts: DataFrame) -> DataFrame:
    """Every formula with each current post that has it: (formula, Id, occurrences).

    Formulas are cut out before the current versions are chosen, so bodies are
    never shuffled. Counting per post needs no further shuffle, and a formula
    that very many posts use is no hot spot.
    """
    slim = posts.select("Id", *dict.fromkeys([*POST_VERSION_ORDER, *POST_TIE_BREAKERS]), "AcceptedAnswerId", "ViewCount",
                        formulas(F.col("Body")).alias("formulas"))
    return latest_posts(slim).select("Id", F.explode("formulas").alias("formula")).groupBy("Id", "formula").agg(
        F.count("*").alias("occurrences")).select("formula", "Id", "occurrences")
