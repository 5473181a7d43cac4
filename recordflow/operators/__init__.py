"""DataFrame operators: filters, per-group searches, nested projections, composition and
row-level failure handling."""

from recordflow.operators.compose import chain, concat_tables
from recordflow.operators.filters import (
    drop_falsy,
    filter_equals,
    filter_rows,
    filter_type,
    regex_match,
    reject_rows,
)
from recordflow.operators.groups import (
    find_by_type,
    find_first,
    find_first_truthy,
    first_rows,
    first_truthy,
    head_tail,
    not_empty,
    only_one,
    rest_rows,
)
from recordflow.operators.nested import check_schema, flatten_nested, get_key, get_path, pairs_to_map
from recordflow.operators.results import (
    error_report,
    fold_result,
    recover,
    result_status,
    split_results,
    step,
    try_map,
    try_steps,
    validate,
)

__all__ = [
    "chain", "check_schema", "concat_tables", "drop_falsy", "error_report", "filter_equals",
    "filter_rows", "filter_type", "find_by_type", "find_first", "find_first_truthy",
    "first_rows", "first_truthy", "flatten_nested", "fold_result", "get_key", "get_path",
    "head_tail", "not_empty", "only_one", "pairs_to_map", "recover", "regex_match",
    "reject_rows", "rest_rows", "result_status", "split_results", "step", "try_map",
    "try_steps", "validate",
]
