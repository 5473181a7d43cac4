"""Column functions over JSON text, built on Spark's variant type.

``try_parse_json`` yields NULL for text that is not valid JSON, including documents that
repeat a key, so one parse decides validity. Extraction through a variant tells an absent
key (SQL NULL) from a stored JSON null (a variant null), which ``get_json_object`` cannot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON kinds reported by json_kind, from the variant type name.
KINDS = ("string", "integer", "number", "boolean", "null", "object", "array")


# Integers beyond 64 bits are kept as decimals of 19 digits or more; shorter ones without a fraction,
# such as 5.00, were written with a point.
LONG_INTEGER = r"^DECIMAL\((?:19|[23][0-9]),0\)$"


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def parse_json_object(text: Column) -> Column:
    """The document as a variant when ``text`` is one complete JSON object without repeated keys,
    else NULL.

    The parser stops after the first value, so the text is parsed once as the first element of
    a list that must go on with a hash of the text, which the text itself can't hold.
    """
    end = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end.cast("string"), F.lit("]")))
    complete = computed_once(listed, lambda v: F.when(
        F.try_variant_get(v, "$[1]", "bigint") == end, F.variant_get(v, "$[0]", "variant")))
    return F.when(text.rlike(r"^\s*\{"), complete)


def json_kind(v: Column) -> Column:
    """JSON kind of a variant value: string, integer, number, boolean, null, object or array.

    Integers are values written without fraction or exponent, of up to 38 digits.
    NULL for SQL NULL (an absent path).
    """
    return computed_once(F.schema_of_variant(v), lambda s: (
        F.when(s == "STRING", "string")
        .when((s == "BIGINT") | s.rlike(LONG_INTEGER), "integer")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s.isNotNull(), "number")))


def at_path(v: Column, path: str) -> Column:
    """Variant at a ``$.a.b`` path; SQL NULL when absent or when a step is not an object."""
    return F.variant_get(v, path, "variant")


def json_int(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer, else NULL."""
    return computed_once(at_path(v, path), lambda x: F.when(
        F.schema_of_variant(x) == "BIGINT", F.variant_get(x, "$", "bigint")))


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return computed_once(at_path(v, path), lambda x: F.when(
        F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string")))
