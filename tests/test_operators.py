"""Operators on small tables built here, each checked against a plain Python version of the
same rule. The rows include nulls, zeros, empty text, repeated keys and repeated rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators import (
    chain,
    check_schema,
    concat_tables,
    drop_falsy,
    error_report,
    filter_equals,
    filter_rows,
    filter_type,
    find_by_type,
    find_first,
    find_first_truthy,
    first_truthy,
    flatten_nested,
    fold_result,
    get_key,
    get_path,
    head_tail,
    not_empty,
    only_one,
    recover,
    regex_match,
    reject_rows,
    rest_rows,
    result_status,
    split_results,
    step,
    try_map,
    try_steps,
    validate,
)
from recordflow.operators.groups import first_rows

# (g, o, v, kind): group, position in the group, a value, a kind tag.
ROWS = [
    ("a", 1, 0, "x"), ("a", 2, 5, "y"), ("a", 3, None, "y"), ("a", 4, 7, None),
    ("b", 1, None, None), ("b", 2, 0, "x"),
    ("c", 1, 3, "y"),
    ("d", 1, 2, "x"), ("d", 2, 2, "x"), ("d", 3, 4, "x"),
    (None, 1, 9, "y"), (None, 2, 0, "x"),
]
SCHEMA = "g string, o int, v int, kind string"


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def groups():
    out = {}
    for r in sorted(ROWS, key=lambda r: r[1]):
        out.setdefault(r[0], []).append(r)
    return out


def collect(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_filter_and_reject_are_complements(df):
    pred = F.col("v") > 2
    kept = collect(filter_rows(df, pred), "g", "o")
    dropped = collect(reject_rows(df, pred), "g", "o")
    assert kept == sorted(((r[0], r[1]) for r in ROWS if r[2] is not None and r[2] > 2), key=repr)
    assert dropped == sorted(((r[0], r[1]) for r in ROWS if not (r[2] is not None and r[2] > 2)), key=repr)
    assert len(kept) + len(dropped) == len(ROWS)


def test_filter_equals_treats_null_as_equal(df):
    assert collect(filter_equals(df, "kind", None), "g", "o") == sorted(
        ((r[0], r[1]) for r in ROWS if r[3] is None), key=repr)
    assert collect(filter_equals(df, F.col("v") + 1, 1), "g", "o") == sorted(
        ((r[0], r[1]) for r in ROWS if r[2] == 0), key=repr)


def test_filter_type_exact_match(df):
    assert collect(filter_type(df, "y", "kind"), "g", "o") == sorted(
        ((r[0], r[1]) for r in ROWS if r[3] == "y"), key=repr)


def test_drop_falsy_drops_null_and_zero(df):
    assert collect(drop_falsy(df, "v"), "g", "o") == sorted(((r[0], r[1]) for r in ROWS if r[2]), key=repr)


def test_drop_falsy_on_text_and_arrays(spark):
    d = spark.createDataFrame([(1, "", []), (2, "x", [0]), (3, None, None), (4, " ", [])],
                              "id int, s string, a array<int>")
    assert [r.id for r in drop_falsy(d, "s").orderBy("id").collect()] == [2, 4]
    assert [r.id for r in drop_falsy(d, "a").orderBy("id").collect()] == [2]


def test_first_truthy_per_group(df):
    got = dict(first_truthy(df, "v", ["g"], ["o"], default=-1).collect())
    want = {g: next((r[2] for r in rs if r[2]), -1) for g, rs in groups().items()}
    assert got == want


def test_first_truthy_with_predicate_may_be_falsy(df):
    got = dict(first_truthy(df, "v", ["g"], ["o"], default=-1, where=F.col("kind") == "x").collect())
    want = {g: next((r[2] for r in rs if r[3] == "x"), -1) for g, rs in groups().items()}
    assert got == want
    assert got["a"] == 0


def test_not_empty_and_only_one(df):
    where = F.col("kind") == "x"
    ne = dict(not_empty(df, ["g"], where=where).collect())
    oo = dict(only_one(df, ["g"], where=where).collect())
    for g, rs in groups().items():
        n = sum(1 for r in rs if r[3] == "x")
        assert ne[g] == (n > 0)
        assert oo[g] == (n == 1)
    assert dict(only_one(df, ["g"]).collect())["c"] is True


@pytest.mark.parametrize("key", [None, "id"])
def test_rest_rows_drops_first_of_each_group(df, key):
    d = df.withColumn("id", F.monotonically_increasing_id())
    got = collect(rest_rows(d, ["g"], ["o"], key=key), "g", "o")
    want = sorted(((r[0], r[1]) for rs in groups().values() for r in rs[1:]), key=repr)
    assert got == want


def test_head_tail_pairs_first_truthy_with_positional_tail(df):
    got = {r["g"]: (r["head"], list(r["tail"])) for r in head_tail(df, "v", ["g"], ["o"]).collect()}
    want = {g: (next((r[2] for r in rs if r[2]), None), [r[2] for r in rs[1:]]) for g, rs in groups().items()}
    assert got == want
    assert got["c"] == (3, [])


def test_find_first_keeps_falsy_match(df):
    got = {r["g"]: r["o"] for r in find_first(df, F.col("kind") == "x", ["g"], ["o"]).collect()}
    want = {g: next(r[1] for r in rs if r[3] == "x") for g, rs in groups().items() if any(r[3] == "x" for r in rs)}
    assert got == want


def test_find_first_truthy_skips_falsy_match(df):
    got = {r["g"]: r["o"] for r in find_first_truthy(df, "v", F.col("kind") == "x", ["g"], ["o"]).collect()}
    want = {g: next(r[1] for r in rs if r[3] == "x" and r[2])
            for g, rs in groups().items() if any(r[3] == "x" and r[2] for r in rs)}
    assert got == want


def test_find_by_type(df):
    got = {r["g"]: r["o"] for r in find_by_type(df, "y", ["g"], ["o"], type_col="kind").collect()}
    want = {g: next(r[1] for r in rs if r[3] == "y") for g, rs in groups().items() if any(r[3] == "y" for r in rs)}
    assert got == want


def test_first_rows_top_n(df):
    got = collect(first_rows(df, ["g"], ["o"], 2), "g", "o")
    want = sorted(((r[0], r[1]) for rs in groups().values() for r in rs[:2]), key=repr)
    assert got == want


def test_concat_tables_keeps_duplicates_and_origin(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, s string")
    b = spark.createDataFrame([(1, 2.5)], "id int, f double")
    out = concat_tables([a, b], batch_col="part")
    assert out.columns == ["id", "s", "part", "f"]
    assert collect(out, "id", "s", "f", "part") == sorted([(1, "x", None, 0), (1, "x", None, 0), (1, None, 2.5, 1)],
                                                          key=repr)
    with pytest.raises(ValueError):
        concat_tables([])


def test_get_key_on_map_struct_and_pairs(spark):
    d = spark.createDataFrame(
        [(1, {"a": "1"}, ("s", None), [("a", "1"), ("a", "2")]), (2, None, None, None), (3, {}, ("t", "u"), [])],
        "id int, m map<string,string>, st struct<a:string,b:string>, p array<struct<key:string,value:string>>")
    assert [r.x for r in get_key(d, "m", "a", "x").orderBy("id").collect()] == ["1", None, None]
    assert [r.x for r in get_key(d, "st", "a", "x").orderBy("id").collect()] == ["s", None, "t"]
    assert [r.x for r in get_key(d, "st", "zz", "x").orderBy("id").collect()] == [None, None, None]
    assert [r.x for r in get_key(d, "p", "a", "x").orderBy("id").collect()] == ["2", None, None]


# JSON documents made up for the test: absent key, stored null, wrong kind, broken text.
DOCS = [
    (1, '{"attrs": {"k": 3}}'),
    (2, '{"attrs": {"k": null}}'),
    (3, '{"attrs": {}}'),
    (4, '{"attrs": 5}'),
    (5, '{"attrs": {"k": "3"}}'),
    (6, 'not json'),
    (7, None),
    (8, '{"attrs": {"k": 1, "k": 2}}'),
    (9, '[1, 2]'),
]


def _path_rule(text):
    """Plain Python version of get_path on JSON text with default -1."""
    if text is None:
        return -1
    try:
        doc = json.loads(text, object_pairs_hook=_no_repeats)
    except ValueError:
        return -1
    if not isinstance(doc, dict) or not isinstance(doc.get("attrs"), dict) or "k" not in doc["attrs"]:
        return -1
    k = doc["attrs"]["k"]
    return k if isinstance(k, int) and not isinstance(k, bool) else None


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def test_get_path_tells_absent_from_null(spark):
    d = spark.createDataFrame(DOCS, "id int, payload string")
    got = {r.id: r.k for r in get_path(d, "payload", ["attrs", "k"], "k", "bigint", default=-1).collect()}
    assert got == {i: _path_rule(t) for i, t in DOCS}
    assert got[2] is None and got[3] == -1


def test_get_path_on_structs_and_maps(spark):
    d = spark.createDataFrame(
        [(1, ({"k": "v"},)), (2, ({},)), (3, (None,)), (4, None)],
        "id int, s struct<attrs:map<string,string>>")
    got = {r.id: r.x for r in get_path(d, "s", ["attrs", "k"], "x", "string", default="none").collect()}
    assert got == {1: "v", 2: "none", 3: "none", 4: "none"}


def test_regex_match_only_at_start(spark):
    d = spark.createDataFrame([("abc-1",), ("xabc-2",), (None,), ("abc-",)], "s string")
    out = regex_match(d, "s", r"abc-([0-9]+)", groups=["n"])
    assert collect(out, "s", "n") == [("abc-1", "1")]


def test_flatten_nested_keeps_order_nulls_and_repeats(spark):
    d = spark.createDataFrame([(1, [["a", None], None, [], ["a"]]), (2, None)], "id int, a array<array<string>>")
    got = [(r.id, r.pos, r.x) for r in flatten_nested(d, "a", "x").orderBy("id", "pos").collect()]
    assert got == [(1, 0, "a"), (1, 1, None), (1, 2, "a")]


def test_chain_applies_left_to_right(df):
    assert chain(df, []) is df
    out = chain(df, [lambda d: d.withColumn("w", F.col("v") * 2), lambda d: d.where(F.col("w") > 6)])
    assert collect(out, "g", "o") == sorted(((r[0], r[1]) for r in ROWS if r[2] is not None and r[2] * 2 > 6),
                                            key=repr)


def _checked(df):
    return try_steps(df, [
        step("has_v", F.col("v").isNotNull(), code=422, message="v missing"),
        step("v_small", F.col("v") < 6, code=400, message="v too large"),
        step("has_kind", F.col("kind").isNotNull(), code=422, message="kind missing"),
    ])


def _first_failure(r):
    if r[2] is None:
        return "has_v"
    if not r[2] < 6:
        return "v_small"
    if r[3] is None:
        return "has_kind"
    return None


def test_try_steps_first_failure_wins(df):
    got = {(r.g, r.o): r.s for r in _checked(df).select("g", "o", F.col("_error.name").alias("s")).collect()}
    assert got == {(r[0], r[1]): _first_failure(r) for r in ROWS}


def test_split_fold_status_and_report(df):
    checked = _checked(df)
    good, bad = split_results(checked)
    assert good.count() + bad.count() == len(ROWS)
    assert good.where(F.col("_error").isNotNull()).count() == 0
    status = {(r.g, r.o): r.status for r in result_status(checked).collect()}
    assert status == {(r[0], r[1]): "ok" if _first_failure(r) is None else "fail" for r in ROWS}
    assert {r.status for r in result_status(df).collect()} == {"ok"}
    folded = {(r.g, r.o): r.f for r in fold_result(checked, F.col("_error.name"), F.col("kind"), "f").collect()}
    assert folded == {(r[0], r[1]): _first_failure(r) or r[3] for r in ROWS}
    report = error_report(checked, ["g", "o"], "urn:test").collect()
    assert len(report) == sum(1 for r in ROWS if _first_failure(r))
    for r in report:
        assert r.urn == f"urn:test:error:{r.step}"
        assert r.code in (400, 422)


def test_validate_turns_success_into_failure(df):
    out = validate(df, F.col("v") != 0, "nonzero", code=409)
    got = {(r.g, r.o): (r.e.code if r.e else None) for r in out.select("g", "o", F.col("_error").alias("e")).collect()}
    # A NULL check result counts as not passing.
    assert got == {(r[0], r[1]): (None if r[2] not in (0, None) else 409) for r in ROWS}


def test_recover_replaces_selected_failures(df):
    checked = _checked(df)
    out = recover(checked, {"kind": F.lit("fallback")}, where=F.col("_error.name") == "has_kind")
    rows = {(r.g, r.o): r for r in out.collect()}
    for r in ROWS:
        got = rows[(r[0], r[1])]
        if _first_failure(r) == "has_kind":
            assert got.kind == "fallback" and got._error is None and got.recovered
        else:
            assert got.kind == r[3] and not got.recovered
            assert (got._error is None) == (_first_failure(r) is None)


def _half(x):
    if x is None:
        raise ValueError("no value")
    if x % 2:
        raise ArithmeticError(f"{x} is odd")
    return x // 2


def test_try_map_captures_exceptions_per_row(df):
    out = try_map(df, _half, ["v"], "h", T.IntegerType(), name="halve", code=418)
    got = {(r.g, r.o): (r.h, r.e.klass if r.e else None, r.e.code if r.e else None)
           for r in out.select("g", "o", "h", F.col("_error").alias("e")).collect()}
    want = {}
    for r in ROWS:
        try:
            want[(r[0], r[1])] = (_half(r[2]), None, None)
        except Exception as exc:
            want[(r[0], r[1])] = (None, type(exc).__name__, 418)
    assert got == want


def test_try_map_skips_rows_that_already_failed(df):
    checked = validate(df, F.col("kind").isNotNull(), "has_kind")
    out = try_map(checked, _half, ["v"], "h", T.IntegerType())
    for r in out.collect():
        if r.kind is None:
            assert r._error.name == "has_kind" and r.h is None


def test_check_schema_flags_wrong_kinds(spark):
    d = spark.createDataFrame(DOCS, "id int, payload string")
    out = check_schema(d, "payload", {"attrs": ("object",), "attrs.k": ("integer",)}, out="bad",
                       typed={"k": ("attrs.k", "bigint")})
    got = {r.id: (r.bad, r.k) for r in out.collect()}
    assert got == {1: (False, 3), 2: (False, None), 3: (False, None), 4: (True, None), 5: (True, None),
                   6: (True, None), 7: (True, None), 8: (True, None), 9: (True, None)}


def test_running_offset_across_buckets(spark):
    from recordflow.operators.groups import running_offset
    # One hot group over many buckets, a small group, and NULL weights.
    rows = [("hot", i, i // 7, (i % 4) or None) for i in range(60)] + [("cold", 1, 0, 3), ("cold", 2, 0, 2)]
    d = spark.createDataFrame(rows, "g string, o int, b int, w int")
    got = {(r.g, r.o): r.off for r in running_offset(d, ["g"], ["o"], F.col("w"), "off", F.col("b")).collect()}
    want, acc = {}, {}
    for g, o, _, w in sorted(rows, key=lambda r: (r[0], r[1])):
        want[(g, o)] = acc.get(g, 0)
        acc[g] = acc.get(g, 0) + (w or 0)
    assert got == want
