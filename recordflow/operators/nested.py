"""Projections into nested values: keys of pair lists and maps, paths into JSON and structs,
flattening of nested arrays, and schema checks of JSON documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.json import json_kind, parse_json_object
from recordflow.operators.results import barrier


def pair_value(pairs: Column, key: str) -> Column:
    """Value paired with ``key`` in an array of (key, value) structs; the last pair wins."""
    hits = F.filter(pairs, lambda p: p["key"] == F.lit(key))
    return F.try_element_at(hits, F.lit(-1))["value"]


def pairs_to_map(pairs: Column) -> Column:
    """An array of (key, value) structs as a map, later pairs winning for repeated keys.

    Pairs with a NULL key are skipped; a NULL array gives an empty map.
    """
    kept = F.filter(
        pairs,
        lambda p, i: p["key"].isNotNull()
        & ~F.exists(F.slice(pairs, i + 2, F.size(pairs)), lambda q: q["key"] == p["key"]),
    )
    empty = F.create_map().cast(T.MapType(T.StringType(), T.StringType()))
    return F.coalesce(F.map_from_entries(kept), empty)


def get_key(df: DataFrame, c: str, key: str, out: str) -> DataFrame:
    """Project one key of a map, struct or (key, value) pair list; absent or NULL gives NULL."""
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, T.MapType):
        value = F.try_element_at(col, F.lit(key))
    elif isinstance(dtype, T.StructType):
        value = col.getField(key) if key in dtype.fieldNames() else F.lit(None)
    elif isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        value = pair_value(col, key)
    else:
        raise TypeError(f"get_key needs a map, struct or pair list, not {dtype.simpleString()}")
    return df.withColumn(out, value)


def _json_path(path: Sequence[str]) -> str:
    return "$" + "".join("['" + p.replace("'", "\\'") + "']" for p in path)


_KIND_FOR_TYPE = {
    "bigint": ("integer",),
    "int": ("integer",),
    "string": ("string",),
    "boolean": ("boolean",),
    "double": ("integer", "number"),
}


def json_path_value(v: Column, path: Sequence[str], dtype: str, default=None) -> Column:
    """Nested value at ``path`` of a parsed JSON object.

    ``default`` when there is no object, or a step of the path is absent or not
    an object; NULL for a stored JSON null or a value of another kind than ``dtype``.
    """
    x = F.variant_get(v, _json_path(path), "variant")
    kinds = _KIND_FOR_TYPE.get(dtype)
    typed = F.try_variant_get(x, "$", dtype)
    if kinds is not None:
        typed = F.when(json_kind(x).isin(*kinds), typed)
    return F.when(x.isNull(), F.lit(default).cast(dtype)).otherwise(typed)


def get_path(
    df: DataFrame, c: str, path: Sequence[str], out: str, dtype: str = "string", default=None
) -> DataFrame:
    """Project a nested value; an absent key gives ``default`` and a stored null stays NULL.

    Works on JSON text, structs and maps. A path that runs into a NULL or non-object value
    gives ``default``.
    """
    if not path:
        raise ValueError("get_path needs a non-empty path")
    col_type = df.schema[c].dataType
    if isinstance(col_type, T.StringType):
        parsed = barrier(df.withColumn("_parsed", parse_json_object(F.col(c))), "_parsed")
        return parsed.withColumn(out, json_path_value(F.col("_parsed"), path, dtype, default)).drop("_parsed")
    dflt = F.lit(default).cast(dtype)
    cur, cur_type = F.col(c), col_type
    present = F.lit(True)
    for step in path:
        if isinstance(cur_type, T.StructType):
            if step not in cur_type.fieldNames():
                return df.withColumn(out, dflt)
            here = cur.isNotNull()
            cur, cur_type = cur.getField(step), cur_type[step].dataType
        elif isinstance(cur_type, T.MapType):
            here = F.coalesce(F.map_contains_key(cur, F.lit(step)), F.lit(False))
            cur, cur_type = F.try_element_at(cur, F.lit(step)), cur_type.valueType
        else:
            return df.withColumn(out, dflt)
        present = present & here
    value = F.when(present, cur.cast(dtype)).otherwise(dflt)
    return df.withColumn(out, value)


def flatten_nested(df: DataFrame, c: str, out: str, pos: str = "pos") -> DataFrame:
    """Remove one level of nesting from an array of arrays, one row per element in order.

    NULL inner arrays are skipped; NULL elements and duplicates are kept.
    """
    inner = F.flatten(F.filter(F.col(c), lambda a: a.isNotNull()))
    return df.select("*", F.posexplode(inner).alias(pos, out)).drop(c)


# JSON kinds each declared field type accepts.
FIELD_KINDS = {
    "string": ("string",),
    "int": ("integer",),
    "bigint": ("integer",),
    "integer": ("integer",),
    "number": ("integer", "number"),
    "object": ("object",),
    "boolean": ("boolean",),
}


def check_schema(
    df: DataFrame,
    c: str,
    expected: Mapping[str, Sequence[str]],
    out: str = "mismatch",
    typed: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Flag JSON documents that do not fit an expected schema.

    ``expected`` maps a dotted path to the JSON kinds allowed there. A document fails when it
    is not one JSON object without repeated keys, or when a present, non-null value has a
    kind not allowed. Missing fields, nulls and extra fields pass. ``typed`` maps output
    columns to (path, type) and yields those values for documents that fit, NULL otherwise.
    """
    df = barrier(df.withColumn("_parsed", parse_json_object(F.col(c))), "_parsed")
    v = F.col("_parsed")
    bad = v.isNull()
    for path, kinds in expected.items():
        x = F.variant_get(v, _json_path(path.split(".")), "variant")
        bad = bad | F.coalesce(~json_kind(x).isin("null", *kinds), F.lit(False))
    out_df = barrier(df.withColumn(out, F.coalesce(bad, F.lit(True))), out)
    for name, (path, dtype) in (typed or {}).items():
        x = F.variant_get(v, _json_path(path.split(".")), "variant")
        out_df = out_df.withColumn(name, F.when(~F.col(out), F.try_variant_get(x, "$", dtype)))
    return out_df.drop("_parsed")
