"""Text expressions: key normalisation, keyword tests, descriptor cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DESCRIPTOR_MARKERS


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tenant_key(c) -> Column:
    """Case- and blank-insensitive tenant key: ``lower(trim(c))``."""
    return F.lower(F.trim(_as_col(c)))


def upper_key(c) -> Column:
    """Upper-cased trimmed key; NULL when NULL or blank."""
    k = F.upper(F.trim(_as_col(c)))
    return F.when(k != F.lit(""), k)


def fill_label(c, label: str, blank_is_null: bool = False) -> Column:
    """Replace NULL (and optionally ``''``) with a label."""
    c = _as_col(c)
    if blank_is_null:
        c = F.nullif(c, F.lit(""))
    return F.coalesce(c, F.lit(label))


def contains_any(c, keywords: Sequence[str]) -> Column:
    """Case-insensitive substring match against any keyword; NULL input gives false."""
    up = F.upper(_as_col(c))
    tests = [F.coalesce(up.contains(k.upper()), F.lit(False)) for k in keywords]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def param_filter(c, value: str, all_disables: bool = True) -> Column:
    """Equality with a report parameter.

    With ``all_disables`` the value ``All`` (in any case) turns the filter off,
    as for the user-type parameter; otherwise ``All`` is an ordinary value, as
    for the market segment, whose rows include an ``All`` segment.
    """
    if all_disables and value.upper() == "ALL":
        return F.lit(True)
    return F.coalesce(_as_col(c) == F.lit(value), F.lit(False))


def strip_marker(c, markers: Sequence[str] = DESCRIPTOR_MARKERS) -> Column:
    """Remove the first marker (in list order) that occurs, with all its occurrences, and right-trim.

    The original value is kept when no marker occurs or nothing is left.
    """
    c = _as_col(c)
    out = c
    for m in reversed(markers):
        cleaned = F.rtrim(F.replace(c, F.lit(m), F.lit("")))
        # rtrim only strips spaces; also strip other trailing white space.
        cleaned = F.regexp_replace(cleaned, r"\s+$", "")
        out = F.when(c.contains(m), F.when(cleaned != F.lit(""), cleaned).otherwise(c)).otherwise(out)
    return out


def synthetic_id(*parts) -> Column:
    """Join parts with ``_``; NULL if any part is NULL (``concat``, not ``concat_ws``)."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("_"))
        pieces.append(_as_col(p))
    return F.concat(*pieces)


def timestamp_text(c) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` (fixed width, trailing zeros kept)."""
    return F.date_format(_as_col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
