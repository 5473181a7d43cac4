"""Row-level failures carried as values.

A step that can fail records its failure in a nullable ``_error`` struct column instead of
stopping the job; NULL means the row is still good. Once a row has failed, later steps keep
its first failure. Every step is a projection, so a chain of steps adds no shuffle.

``_error`` fields: message, name (failing step), code (status, 500 by default), klass
(error class), ctx (context map), retryable, traceback.
"""

from __future__ import annotations

import traceback as _traceback
from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ERROR = "_error"

ERROR_TYPE = T.StructType([
    T.StructField("message", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("klass", T.StringType()),
    T.StructField("ctx", T.MapType(T.StringType(), T.StringType())),
    T.StructField("retryable", T.BooleanType()),
    T.StructField("traceback", T.StringType()),
])


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def error_value(
    name,
    message="",
    code=500,
    klass="",
    ctx: Mapping[str, str] | Column | None = None,
    retryable=False,
    traceback=None,
) -> Column:
    """An ``_error`` struct; arguments may be Python values or Columns."""
    if isinstance(ctx, Column):
        ctx_col = ctx
    elif ctx:
        ctx_col = F.create_map(*[F.lit(x) for kv in ctx.items() for x in kv])
    else:
        ctx_col = F.create_map()
    return F.struct(
        _lit(message).cast("string").alias("message"),
        _lit(name).cast("string").alias("name"),
        F.coalesce(_lit(code).cast("int"), F.lit(500)).alias("code"),
        _lit(klass).cast("string").alias("klass"),
        ctx_col.cast(ERROR_TYPE["ctx"].dataType).alias("ctx"),
        _lit(retryable).cast("boolean").alias("retryable"),
        _lit(traceback).cast("string").alias("traceback"),
    )


def with_errors(df: DataFrame) -> DataFrame:
    """Add an empty ``_error`` column when the table has none."""
    if ERROR in df.columns:
        return df
    return df.withColumn(ERROR, F.lit(None).cast(ERROR_TYPE))


def validate(
    df: DataFrame,
    check: Column,
    name: str,
    message="",
    code=500,
    klass="",
    ctx=None,
    retryable=False,
) -> DataFrame:
    """Turn a good row into a failure when ``check`` is false or unknown; failed rows keep theirs."""
    df = with_errors(df)
    failed = ~F.coalesce(check, F.lit(False))
    new = F.when(failed, error_value(name, message, code, klass, ctx, retryable))
    return df.withColumn(ERROR, F.coalesce(F.col(ERROR), new))


def step(name: str, check: Column, code=500, message="", klass="") -> Callable[[DataFrame], DataFrame]:
    """A fallible step for try_steps: fails rows where ``check`` does not hold."""
    return lambda df: validate(df, check, name, message=message, code=code, klass=klass)


def barrier(df: DataFrame, column: str = ERROR) -> DataFrame:
    """Stop later uses of a column from being inlined into the steps that built it.

    Without it, Catalyst repeats every step in a filter on ``_error``, and the plan grows
    exponentially with the number of steps; a parsed document would be parsed for each field. Every row is kept; filters on other columns
    still reach the scan.
    """
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(F.array(F.col(column))).alias(column))


def try_steps(df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Chain fallible steps; the first failure wins and later checks do not change it."""
    out = with_errors(df)
    for s in steps:
        out = s(out)
    return barrier(out)


def split_results(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The good rows and the failed rows, as two tables.

    Both halves recompute their input; persist it first when the steps are costly.
    """
    df = with_errors(df)
    return df.where(F.col(ERROR).isNull()), df.where(F.col(ERROR).isNotNull())


def fold_result(df: DataFrame, on_fail: Column, on_ok: Column, out: str) -> DataFrame:
    """Collapse each row's result to one value: ``on_fail`` for failures, ``on_ok`` otherwise."""
    df = with_errors(df)
    return df.withColumn(out, F.when(F.col(ERROR).isNull(), on_ok).otherwise(on_fail))


def result_status(df: DataFrame, out: str = "status") -> DataFrame:
    """Label each row 'ok' or 'fail'; a table without ``_error`` is all 'ok'."""
    if ERROR not in df.columns:
        return df.withColumn(out, F.lit("ok"))
    return df.withColumn(out, F.when(F.col(ERROR).isNull(), "ok").otherwise("fail"))


def recover(df: DataFrame, replacements: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Replace selected failures with fallback values and clear their failure.

    Rows that failed and match ``where`` (all failures when omitted) get the replacement
    columns and become good rows; adds a boolean ``recovered`` column.
    """
    df = with_errors(df)
    pick = F.col(ERROR).isNotNull() & (F.coalesce(where, F.lit(False)) if where is not None else F.lit(True))
    cols = {name: F.when(pick, value).otherwise(F.col(name) if name in df.columns else F.lit(None))
            for name, value in replacements.items()}
    cols["recovered"] = pick
    cols[ERROR] = F.when(pick, F.lit(None).cast(ERROR_TYPE)).otherwise(F.col(ERROR))
    return df.withColumns(cols)


def error_report(df: DataFrame, keys: Sequence[str], urn_base: str) -> DataFrame:
    """Failures as reports: keys, error (message), code, step (name), ctx, klass and an URN.

    The URN is ``<urn_base>:error:<step>``.
    """
    df = barrier(with_errors(df))
    e = F.col(ERROR)
    return df.where(e.isNotNull()).select(
        *keys,
        e["message"].alias("error"),
        e["code"].alias("code"),
        e["name"].alias("step"),
        e["ctx"].alias("ctx"),
        F.concat(F.lit(f"{urn_base}:error:"), e["name"]).alias("urn"),
        e["klass"].alias("klass"),
    )


def try_map(
    df: DataFrame,
    fn: Callable,
    inputs: Sequence[str],
    out: str,
    dtype: T.DataType,
    name: str | None = None,
    code: int = 500,
) -> DataFrame:
    """Apply a Python function to each good row; exceptions become ``_error`` values.

    The function runs in Arrow batches. A return value fills ``out``; an exception leaves
    ``out`` NULL and records message, step name, code, class and traceback. Rows that have
    already failed are not passed to the function.
    """
    df = with_errors(df)
    _ship_by_value(fn)
    step_name = name or getattr(fn, "__name__", "try_map")
    result_type = T.StructType([
        T.StructField("value", dtype),
        T.StructField("message", T.StringType()),
        T.StructField("klass", T.StringType()),
        T.StructField("traceback", T.StringType()),
    ])

    @F.pandas_udf(result_type)
    def apply(ok: pd.Series, *cols: pd.Series) -> pd.DataFrame:
        n = len(ok)
        values, messages, klasses, traces = [None] * n, [None] * n, [None] * n, [None] * n
        args_by_col = [[None if _is_missing(x) else x for x in c.tolist()] for c in cols]
        for i, good in enumerate(ok.tolist()):
            if not good:
                continue
            try:
                values[i] = fn(*[a[i] for a in args_by_col])
            except Exception as exc:
                messages[i] = str(exc)
                klasses[i] = type(exc).__name__
                traces[i] = _stack_text(exc)
        return pd.DataFrame({"value": values, "message": messages, "klass": klasses, "traceback": traces})

    r = apply(F.col(ERROR).isNull(), *[F.col(c) for c in inputs])
    tmp = "_try_result"
    staged = df.withColumn(tmp, r)
    res = F.col(tmp)
    failed = res["klass"].isNotNull()
    new_error = F.when(failed, error_value(step_name, res["message"], code, res["klass"], None, False,
                                            res["traceback"]))
    return staged.withColumns({
        out: res["value"],
        ERROR: F.coalesce(F.col(ERROR), new_error),
    }).drop(tmp)


def _stack_text(exc: Exception) -> str:
    """The traceback as Python prints it, without the marks below each line, which are slow to place."""
    whole = part = _traceback.TracebackException.from_exception(exc)
    while part:
        for frame in part.stack:
            frame.colno = None
        part = part.__cause__ or part.__context__
    return "".join(whole.format())


def _ship_by_value(fn: Callable) -> None:
    """Send this package and the function's module to Python workers by value, so workers
    need not have them installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__ not in ("__main__", "builtins") \
            and not module.__name__.startswith(__name__.split(".")[0] + "."):
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass


def _is_missing(x) -> bool:
    if x is None:
        return True
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False
