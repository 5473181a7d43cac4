"""JSON output that keeps null fields and exact decimals.

Spark's JSON writer omits null fields by default and writes decimals as JSON numbers, which
many readers turn into binary floats. These helpers spell out every null field, write
decimals at any depth as text with the column's scale in plain digits, and write timestamps
with six fractional digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamp text with microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def decimals_as_text(c: Column, dtype: T.DataType) -> Column:
    """``c`` with every decimal inside it, at any depth, cast to text in plain digits."""
    if isinstance(dtype, T.DecimalType):
        return c.cast("string")
    if isinstance(dtype, T.StructType):
        if not _has_decimal(dtype):
            return c
        fields = [decimals_as_text(c.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType) and _has_decimal(dtype):
        return F.transform(c, lambda x: decimals_as_text(x, dtype.elementType))
    if isinstance(dtype, T.MapType) and _has_decimal(dtype.valueType):
        return F.transform_values(c, lambda k, v: decimals_as_text(v, dtype.valueType))
    return c


def _has_decimal(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.DecimalType):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_decimal(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_decimal(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _has_decimal(dtype.keyType) or _has_decimal(dtype.valueType)
    return False


def exact_decimals(df: DataFrame) -> DataFrame:
    """``df`` with decimals at any depth turned into text; other columns unchanged."""
    return df.select(*[decimals_as_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def json_rows(df: DataFrame, cols: Sequence[str], out: str = "doc", decimals_as_strings: bool = True) -> Column:
    """A JSON object text per row with keys ``cols``; null fields are written as JSON null."""
    fields = [df.schema[c] for c in cols]
    parts = [decimals_as_text(F.col(f.name), f.dataType).alias(f.name) if decimals_as_strings else F.col(f.name)
             for f in fields]
    return F.to_json(F.struct(*parts), JSON_OPTIONS).alias(out)


def write_json(df: DataFrame, path: str, decimals_as_strings: bool = True, mode: str = "overwrite") -> None:
    """Write ``df`` as JSON lines files under ``path``, keeping null fields and exact decimals."""
    out = exact_decimals(df) if decimals_as_strings else df
    out.write.mode(mode).options(**JSON_OPTIONS).json(path)
