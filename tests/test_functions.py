"""Column functions on small rows built here, checked against expected values written out."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions import json_kind, last_frame, message_template, parse_json_object, truthy


def test_truthy_by_type(spark):
    d = spark.createDataFrame(
        [(0, 0.0, "", [], False), (2, -0.5, "a", [0], True), (None, None, None, None, None)],
        "i int, f double, s string, a array<int>, b boolean")
    got = [tuple(r) for r in d.select(
        truthy(F.col("i"), T.IntegerType()), truthy(F.col("f"), T.DoubleType()),
        truthy(F.col("s"), T.StringType()), truthy(F.col("a"), T.ArrayType(T.IntegerType())),
        truthy(F.col("b"), T.BooleanType())).collect()]
    assert got == [(False,) * 5, (True,) * 5, (False,) * 5]


def test_message_template_masks_numbers_and_quotes(spark):
    # Messages made up for the test.
    rows = [("amount missing or out of range: 1200000.5000",), ("unknown currency 'XYZ'",),
            ("entity ACC-12-0042 not found  ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "m string").select(message_template(F.col("m"))).collect()]
    assert got == ["amount missing or out of range: #", "unknown currency ?", "entity ACC-#-# not found", None]


def test_last_frame_of_a_traceback(spark):
    # A traceback made up for the test.
    tb = ('Traceback (most recent call last):\n  File "/app/jobs/ingest.py", line 10, in run\n    step()\n'
          '  File "/app/jobs/checks.py", line 3, in check_amount\n    raise ValueError("bad")\nValueError: bad')
    d = spark.createDataFrame([(tb,), ("no frames here",), (None,)], "t string")
    got = [r[0] for r in d.select(last_frame(F.col("t"))).collect()]
    assert got[0] == ("/app/jobs/checks.py", "check_amount")
    assert got[1] is None and got[2] is None


def test_json_kinds(spark):
    # JSON texts made up for the test.
    d = spark.createDataFrame([('{"a": "x", "b": 1, "c": 1.5, "d": true, "e": null, "f": {}, "g": []}',)], "s string")
    v = parse_json_object(F.col("s"))
    kinds = d.select(*[json_kind(F.variant_get(v, f"$.{k}", "variant")).alias(k) for k in "abcdefgz"]).first()
    assert tuple(kinds) == ("string", "integer", "number", "boolean", "null", "object", "array", None)


def test_parse_json_object_rejects_non_objects_and_repeated_keys(spark):
    # Texts made up for the test.
    d = spark.createDataFrame([('{"a": 1}',), ('[1]',), ('{"a": 1, "a": 2}',), ('{"a":',), ("",), (None,)], "s string")
    got = [r[0] for r in d.select(parse_json_object(F.col("s")).isNotNull()).collect()]
    assert got == [True, False, False, False, False, False]
