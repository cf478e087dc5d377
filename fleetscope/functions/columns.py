"""Scalar column helpers: URL parts, owner normalisation, units and parsing.

Every helper returns a built-in Spark expression, so plans stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A machine is charged 730 hours per month; storage prices are per GiB.
HOURS_PER_MONTH = 730
BYTES_PER_GIB = 1073741824


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_tail(c: str | Column) -> Column:
    """Text after the last '/', NULL when the input or the tail is empty."""
    tail = F.substring_index(_col(c), "/", -1)
    return F.when(tail != "", tail)


def path_segment(c: str | Column, key: str) -> Column:
    """The segment following ``key/`` in a resource path, NULL if absent.

    ``path_segment("projects/p/zones/z/disks/d", "zones")`` is ``z``; a URL
    prefix before the path does not matter.
    """
    seg = F.regexp_extract(_col(c), rf"(?:^|/){key}/([^/]+)", 1)
    return F.when(seg != "", seg)


def is_unattached(c: str | Column) -> Column:
    """True when a disk owner is missing: NULL, blank, or the text 'None'."""
    col = _col(c)
    return col.isNull() | col.rlike(r"^\s*$") | (col == "None")


def owner(c: str | Column) -> Column:
    """The owner name, or NULL when :func:`is_unattached` holds."""
    return F.when(~is_unattached(c), _col(c))


def gib(bytes_col: str | Column) -> Column:
    """Bytes as GiB (double)."""
    return _col(bytes_col).cast("double") / F.lit(BYTES_PER_GIB)


def whole_number(c: str | Column, max_value: int | None = None) -> Column:
    """True when a text is a non-negative whole number (optionally bounded)."""
    col = _col(c)
    ok = col.isNotNull() & col.rlike(r"^[0-9]+$")
    if max_value is not None:
        as_dec = col.try_cast("decimal(38,0)")
        # a number too long for the decimal is NULL, and out of range
        ok = ok & F.coalesce(as_dec <= F.lit(str(max_value)).cast("decimal(38,0)"), F.lit(False))
    return ok


def parse_rfc3339(c: str | Column) -> Column:
    """An RFC 3339 text with any UTC offset as a UTC instant; NULL if unparseable.

    Digits after the microseconds are cut off.
    """
    col = F.regexp_replace(_col(c), r"(\.\d{6})\d{1,3}", "$1")
    with_frac = F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    no_frac = F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.coalesce(with_frac, no_frac)
