"""XML helpers for dump lines: entity decoding and attribute maps, as built-in expressions.

Decoding is a single left-to-right pass: the text is split before every
``&`` and each piece decodes at most the one reference it starts with, so
``&amp;lt;`` becomes ``&lt;`` and not ``<``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The five predefined XML entities and the characters they stand for.
NAMED_ENTITIES = [("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'")]

#: An attribute: a name, optional blanks around '=', and a double-quoted value.
ATTRIBUTE_PATTERN = r"""\s([^\s=/>"]+)\s*=\s*"([^"]*)\""""

_DECIMAL_REF = r"^&#0*([0-9]{1,7});"
_HEX_REF = r"^&#[xX]0*([0-9a-fA-F]{1,6});"

#: A reference to half of a surrogate pair, as some writers spell characters beyond U+FFFF.
_SURROGATE_REF = r"&#(?:0*5(?:529[6-9]|5[3-9]\d\d|6\d{3}|7[0-2]\d\d|73[0-3]\d|734[0-3])|[xX]0*[dD][89a-fA-F][0-9a-fA-F]{2});"


def _code_point(hex_digits: Column) -> Column:
    """The character of a code point given in hex (UTF-32 decoding of the padded digits)."""
    return F.decode(F.unhex(F.lpad(hex_digits, 8, "0")), "UTF-32")


def _after_reference(piece: Column) -> Column:
    return F.substr(piece, F.instr(piece, ";") + 1)


def _referenced(piece: Column) -> Column:
    """The number that a piece's leading character reference gives, 0 for none."""
    hexa, dec = F.regexp_extract(piece, _HEX_REF, 1), F.regexp_extract(piece, _DECIMAL_REF, 1)
    return F.coalesce(F.conv(hexa, 16, 10).try_cast("long"), dec.try_cast("long"), F.lit(0))


def _join_surrogates(pieces: Column) -> Column:
    """Turn each pair of surrogate references into one reference to the character it stands for."""
    def joined(piece: Column, i: Column) -> Column:
        own, after = _referenced(piece), _referenced(F.coalesce(F.get(pieces, i + 1), F.lit("")))
        before_piece = F.coalesce(F.get(pieces, i - 1), F.lit(""))
        before = _referenced(before_piece)
        high, low = (lambda n: n.between(0xD800, 0xDBFF)), (lambda n: n.between(0xDC00, 0xDFFF))
        whole = F.concat(F.lit("&#"), (own - 0xD800) * 1024 + (after - 0xDC00) + 0x10000, F.lit(";"))
        return (F.when(high(own) & low(after) & (_after_reference(piece) == ""), whole)
                .when(low(own) & high(before) & (_after_reference(before_piece) == ""), _after_reference(piece)).otherwise(piece))

    return F.transform(pieces, joined)


def _decode_piece(piece: Column) -> Column:
    dec = F.regexp_extract(piece, _DECIMAL_REF, 1)
    hexa = F.regexp_extract(piece, _HEX_REF, 1)
    out = None
    for entity, char in NAMED_ENTITIES:
        rest = F.substr(piece, F.lit(len(entity) + 1))
        hit = F.startswith(piece, F.lit(entity))
        value = F.concat(F.lit(char), rest)
        out = F.when(hit, value) if out is None else out.when(hit, value)
    out = out.when(
        (hexa != "") & (F.conv(hexa, 16, 10).try_cast("long") <= 0x10FFFF),
        F.concat(_code_point(hexa), _after_reference(piece)),
    )
    out = out.when(
        (dec != "") & (dec.try_cast("long") <= 0x10FFFF),
        F.concat(_code_point(F.conv(dec, 10, 16)), _after_reference(piece)),
    )
    return out.otherwise(piece)


def decode_entities(text: Column) -> Column:
    """Decode the predefined entities and numeric character references of XML text."""
    pieces = F.split(text, "(?=&)", -1)
    pieces = F.when(text.rlike(_SURROGATE_REF), _join_surrogates(pieces)).otherwise(pieces)
    decoded = F.array_join(F.transform(pieces, _decode_piece), "")
    return F.when(F.instr(text, "&") > 0, decoded).otherwise(text)


def attribute_map(line: Column, lower_names: bool = False) -> Column:
    """Map of attribute name to decoded value; a name given twice keeps its first value."""
    names = F.regexp_extract_all(line, F.lit(ATTRIBUTE_PATTERN), 1)
    if lower_names:
        names = F.transform(names, F.lower)
    values = F.regexp_extract_all(line, F.lit(ATTRIBUTE_PATTERN), 2)
    pairs = F.zip_with(names, values, lambda n, v: F.struct(n.alias("key"), v.alias("value")))
    first = F.filter(pairs, lambda p, i: F.array_position(names, p["key"]) == i + 1)
    decoded = F.transform(
        first, lambda p: F.struct(p["key"].alias("key"), decode_entities(p["value"]).alias("value"))
    )
    return F.map_from_entries(decoded)
