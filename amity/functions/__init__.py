"""Column expressions shared by the readers and operators."""

from amity.functions.columns import (
    AS_OF_DEFAULT,
    address,
    age_years,
    canonical_pair,
    is_blank,
    label,
    month_ignored,
    parse_dob,
    parse_id,
    strip_trailing,
    trim_ws,
)

__all__ = [
    "AS_OF_DEFAULT", "address", "age_years", "canonical_pair", "is_blank", "label",
    "month_ignored", "parse_dob", "parse_id", "strip_trailing", "trim_ws",
]
