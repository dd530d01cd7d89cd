"""Text helpers shared by the feeds, the event validator and the receiver."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode white space (the White_Space property), written as one regex class that
# Java and RE2 read alike. Plain ``trim`` only strips ASCII spaces.
WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_EDGE_SPACE = rf"^{WHITE_SPACE}+|{WHITE_SPACE}+\z"

# Text of a whole number: optional sign, then digits only ("2.0" is not one).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def trim_ws(c: Column) -> Column:
    """Strip Unicode white space at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_blank(c: Column) -> Column:
    """NULL, or nothing left after trimming white space."""
    return c.isNull() | (trim_ws(c) == F.lit(""))


def clean_optional(c: Column) -> Column:
    """Trimmed text, NULL when nothing is left, so absent fields can be omitted."""
    return F.nullif(trim_ws(c), F.lit(""))


def location(city: Column, region: Column) -> Column:
    """'city, region'; the city alone; NULL without a city."""
    return F.when(city.isNotNull(),
                  F.when(region.isNotNull(), F.concat(city, F.lit(", "), region)).otherwise(city))


def join_notes(reason: Column, detail: Column) -> Column:
    """'reason - detail'; either alone; else NULL."""
    return F.coalesce(F.concat(reason, F.lit(" - "), detail), reason, detail)


def strip_sku_suffix(sku: Column) -> Column:
    """Remove one trailing '-1' (A-1 → A, A-1-1 → A-1, A-11 unchanged)."""
    return F.regexp_replace(sku, r"-1\z", "")


def integer_or_null(text: Column) -> Column:
    """The whole number a text holds; NULL when absent or not a whole number."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def bad_integer(text: Column) -> Column:
    """True when a value is present but is not a whole number that fits a bigint."""
    return text.isNotNull() & integer_or_null(text).isNull()


def digest_uuid(*parts: Column) -> Column:
    """A digest of text parts in the form of a UUID: the same parts give the same id."""
    h = F.sha2(F.concat_ws("|", *parts), 256)
    return F.concat_ws("-", *[F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
