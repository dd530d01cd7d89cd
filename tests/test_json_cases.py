"""Untidy JSON values in the order log, with the results worked out by hand. All values are made up for the tests."""

from pyspark.sql import functions as F

from parcelgrid.functions.json import json_kind, parse_items, parse_object, text_struct

ITEM = text_struct("title", "quantity")


def items(spark, text):
    found = spark.createDataFrame([(text,)], "t string").select(parse_items(F.col("t"), ITEM).alias("i")).first().i
    return None if found is None else [tuple(x) for x in found]


def test_items_keep_their_rows(spark):
    assert items(spark, '[{"title":"a","quantity":2.0},{"quantity":null}]') == [("a", "2.0"), (None, None)]
    assert items(spark, '[{"title":{"es":"x"},"quantity":[1]}]') == [(None, None)]
    assert items(spark, '[{"title":"[new] phone"},"junk",{"title":"b"}]') == [("[new] phone", None), (None, None), ("b", None)]
    assert items(spark, "[]") == []
    for text in ('[{"title":"a"}] x', '{"title":"a"}', '[{"title":"a"', None):
        assert items(spark, text) is None


def test_objects_give_scalars_only(spark):
    schema = text_struct("status", ("address", text_struct("city")))
    row = spark.createDataFrame([('{"status":["x"],"address":{"city":"Lima"}}',)], "t string").select(parse_object(F.col("t"), schema).alias("o")).first().o
    assert row.status is None and row.address.city == "Lima"


def test_kinds_of_json(spark):
    cases = {'{"a":1}': "object", '{"a":1} x': "invalid_json", '{"a":1,"a":2}': "object", "{'a':1}": "invalid_json", ' [1]': "array",
             '"x"': "scalar", '{"a":"it\'s"}': "object", "[1": "invalid_json", "": "invalid_json", None: None}
    found = spark.createDataFrame([(t,) for t in cases], "t string").select("t", json_kind(F.col("t")).alias("k")).collect()
    assert {r.t: r.k for r in found} == cases
