"""Contact-field rules: telephone merge, e-mail, postal code, no-data marker, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from padron.functions.numbers import INTEGER_TEXT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_merge(prefix: Column | str, value: Column | str) -> Column:
    """``prefix + ' ' + value`` when both exist; ``value`` otherwise (NULL stays NULL)."""
    a, b = _col(prefix), _col(value)
    return F.coalesce(F.concat(a, F.lit(" "), b), b)


def email_check(c: Column | str) -> Column:
    """Keep the value unchanged if it contains '@'; nothing more is checked."""
    col = _col(c)
    return F.when(col.contains("@"), col)


def postal_code_check(c: Column | str) -> Column:
    """Keep 4-character integer text, or 8 characters whose characters 2-5 are integer text.

    Kept values are returned unchanged ('0123', ' 123' and 'B1900ABC' stay); every
    other length gives NULL.  The outer characters of an 8-character code are not
    checked, so '12345678' passes.
    """
    col = _col(c)
    n = F.length(col)
    return (F.when((n == 4) & col.rlike(INTEGER_TEXT), col)
            .when((n == 8) & F.substring(col, 2, 4).rlike(INTEGER_TEXT), col))


def sentinel_to_null(c: Column | str, marker: str = "s/d") -> Column:
    """NULL when the value is exactly the no-data marker (case-sensitive, untrimmed)."""
    return F.nullif(_col(c), F.lit(marker))


def presence_flag(c: Column | str) -> Column:
    """1 when the field holds any value (even '0' or 'NO'), 0 when it is NULL."""
    return _col(c).isNotNull().cast("int")
