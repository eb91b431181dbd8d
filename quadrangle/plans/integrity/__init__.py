"""Read-only reports of rows that violate a declared constraint."""

from quadrangle.plans.integrity.discovery import discover_keys, discover_references
from quadrangle.plans.integrity.key_checks import (
    check_composite_key,
    check_foreign_key,
    check_offered_keys,
    check_one_feedback,
    check_optional_foreign_key,
    check_primary_key,
    check_unique_name,
)
from quadrangle.plans.integrity.row_checks import (
    check_allowed_values,
    check_between,
    check_length,
    check_lower_bound,
    check_not_null,
    check_time_order,
    check_value_ranges,
)

__all__ = [
    "check_allowed_values",
    "check_between",
    "check_composite_key",
    "check_foreign_key",
    "check_length",
    "check_lower_bound",
    "check_not_null",
    "check_offered_keys",
    "check_one_feedback",
    "check_optional_foreign_key",
    "check_primary_key",
    "check_time_order",
    "check_unique_name",
    "check_value_ranges",
    "discover_keys",
    "discover_references",
]
