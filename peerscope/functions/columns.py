"""Reusable column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A decimal number as text: optional sign, digits, and optionally a point and digits. No
#: thousands separators, exponents, NaN or Infinity.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Outer white space in the Unicode sense; Spark's trim() only strips ASCII spaces.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def nan_to_null(c: Column | str) -> Column:
    """NULL for NaN, the value otherwise (for double columns)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_decimal_text(c: Column | str) -> Column:
    """Parse text as a double; anything but a plain decimal number becomes NULL.

    ``" 12 "`` gives 12.0; ``"1,234"``, ``""``, ``"x"``, ``"NaN"``, ``"1d"``,
    ``"27-145"`` and NULL give NULL. Numeric input is taken through its text form.
    """
    text = trim_unicode(_col(c).cast("string"))
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def per90(total: Column | str, nineties: Column | str) -> Column:
    """A season total per 90 minutes; NULL when either side is NULL or NaN, or nineties is 0."""
    t, n = nan_to_null(total), nan_to_null(nineties)
    return F.when(n != 0, t / n)


def norm_identity_text(c: Column | str) -> Column:
    """Identity text: as text, outer white space removed, lower case; NULL becomes ``nan``."""
    return F.coalesce(F.lower(trim_unicode(_col(c).cast("string"))), F.lit("nan"))


def sha1_hex(*parts: Column) -> Column:
    """Lowercase hex SHA-1 of the UTF-8 text of ``parts`` joined with ``|``.

    Parts must not be NULL (``concat_ws`` would skip them); callers coalesce first.
    """
    return F.sha1(F.concat_ws("|", *parts))


def evidence_text(metric: str, value: Column | str, pct: Column | str) -> Column:
    """``<metric>=<value, 2 decimals> (p<percentile, 0 decimals>)``; NULL if either is NULL.

    ``format_number`` rounds the exact binary value half-to-even, the way Python's
    ``format`` does; its thousands separators are removed.
    """
    v, p = _col(value), _col(pct)
    text = F.concat(
        F.lit(f"{metric}="), F.regexp_replace(F.format_number(v, 2), ",", ""),
        F.lit(" (p"), F.regexp_replace(F.format_number(p, 0), ",", ""), F.lit(")"))
    return F.when(v.isNotNull() & p.isNotNull(), text)


def null_safe_join_condition(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """``left.c <=> right.c`` for every column: NULL key values match each other."""
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def first_by_order(order: Sequence[Column], payload: Sequence[str]) -> Column:
    """Aggregate picking, per group, the row that sorts first by ``order`` (ascending).

    Returns a struct holding the ordering fields ``_o0..`` and the ``payload`` columns.
    ``min`` over a struct compares field by field with NULLs first and NaN last, so
    the result is a deterministic ``first`` that partially aggregates before the
    shuffle: a hot key is collapsed map-side instead of landing in one task.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c) for c in payload]
    return F.min(F.struct(*fields))
