"""Column expressions shared by the operators (all built-in Spark functions)."""

from fleetscope.functions.columns import (
    BYTES_PER_GIB, HOURS_PER_MONTH, gib, is_unattached, owner, path_segment,
    parse_rfc3339, url_tail, whole_number,
)

__all__ = [
    "BYTES_PER_GIB", "HOURS_PER_MONTH", "gib", "is_unattached", "owner",
    "path_segment", "parse_rfc3339", "url_tail", "whole_number",
]
