"""Column-level functions used by the operators and jobs."""

from recordflow.functions.json import (
    at_path,
    json_int,
    json_kind,
    json_string,
    parse_json_object,
)
from recordflow.functions.text import anchored, last_frame, message_template
from recordflow.functions.values import account_key, currency_code, kind_name, truthy

__all__ = [
    "account_key", "anchored", "at_path", "currency_code", "json_int", "json_kind",
    "json_string", "kind_name", "last_frame",
    "message_template", "parse_json_object", "truthy",
]
