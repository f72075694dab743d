"""Column rules: each takes and returns a ``Column`` and runs inside codegen."""

from padron.functions.contacts import (
    email_check,
    postal_code_check,
    prefix_merge,
    presence_flag,
    sentinel_to_null,
)
from padron.functions.missing import MISSING_TOKENS, null_if_missing
from padron.functions.naming import (
    SPANISH_MONTHS,
    dataset_slug,
    fold_header,
    fold_headers,
    snapshot_label,
    snapshot_month,
)
from padron.functions.numbers import canonical_integer_text, integer_fails, integer_value

__all__ = [
    "MISSING_TOKENS", "SPANISH_MONTHS", "canonical_integer_text", "dataset_slug", "fold_header",
    "fold_headers", "integer_fails", "integer_value", "null_if_missing", "prefix_merge",
    "presence_flag", "sentinel_to_null", "snapshot_label", "snapshot_month",
]
