"""JSON columns of the order log, parsed once per column with declared leaf types.

Leaves are read as text by exact, case-sensitive path; a missing key, a JSON null,
an object or an array gives NULL. Item arrays are parsed only when the whole text
is one JSON array, so a lone object, cut-off text, text after the array or NULL
yields no items. An element that is no object is an item without values.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T


def text_struct(*fields) -> T.StructType:
    """A struct schema whose plain names are string leaves and (name, struct) pairs nest."""
    out = []
    for f in fields:
        if isinstance(f, tuple):
            out.append(T.StructField(f[0], f[1], True))
        else:
            out.append(T.StructField(f, T.StringType(), True))
    return T.StructType(out)


def _scalars(parsed: Column, schema: T.StructType) -> Column:
    """``parsed`` with NULL for leaves that hold the JSON text of an object or array."""
    fields = []
    for f in schema.fields:
        value = parsed.getField(f.name)
        if isinstance(f.dataType, T.StructType):
            value = _scalars(value, f.dataType)
        else:
            value = F.when(~(value.rlike(r"^[\[{]") & F.try_parse_json(value).isNotNull()), value)
        fields.append(value.alias(f.name))
    return F.when(parsed.isNotNull(), F.struct(*fields))


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse a JSON object column into a struct of the declared fields."""
    # The lambda's variable holds the parsed object, so the text is parsed once for all fields.
    return F.get(F.transform(F.array(F.from_json(text, schema)), lambda o: _scalars(o, schema)), 0)


def is_single_value(text: Column) -> Column:
    """True when the text is one JSON value with nothing after it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def parse_items(text: Column, element: T.StructType) -> Column:
    """Parse a JSON array of objects; NULL unless the text is a JSON array."""
    # One element that is no object fails the whole array; only then is each element parsed alone.
    one_by_one = F.transform(F.from_json(text, T.ArrayType(T.StringType(), True)),
                             lambda e: F.from_json(F.when(e.startswith("{"), e).otherwise(F.lit("{}")), element))
    items = F.coalesce(F.from_json(text, T.ArrayType(element, True)), one_by_one)
    return F.when(F.json_array_length(text).isNotNull() & is_single_value(text),
                  F.transform(items, lambda e: _scalars(e, element)))


def first_present(items: Column, pick) -> Column:
    """First non-NULL value of ``pick(item)`` in item order (NULL when none)."""
    return F.get(F.filter(F.transform(items, pick), lambda v: v.isNotNull()), 0)


def any_item(items: Column, predicate) -> Column:
    """True when some item satisfies ``predicate`` (a semi join on the row's own array)."""
    return F.coalesce(F.exists(items, predicate), F.lit(False))


def json_kind(text: Column) -> Column:
    """'invalid_json', 'array', 'object' or 'scalar' for a JSON text; NULL for NULL.

    Repeated keys are valid. Single-quoted text is not, so text with an apostrophe
    must also pass the strict parser.
    """
    valid = is_single_value(text) & (~text.contains("'") | F.try_parse_json(text).isNotNull())
    start = F.substring(F.regexp_replace(text, r"^\s+", ""), 1, 1)
    return (F.when(text.isNull(), F.lit(None))
            .when(~valid, F.lit("invalid_json"))
            .when(start == "[", F.lit("array"))
            .when(start == "{", F.lit("object"))
            .otherwise(F.lit("scalar")))
