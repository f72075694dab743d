"""Integer text: canonical telephone parts and integer codes and measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional surrounding whitespace, optional sign, digits, '_' only between digits.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+(_[0-9]+)*\s*$"
# A code or measure: optional sign and digits, optionally followed by '.0', with any whitespace around.
INTEGER_CODE = r"^\s*([+-]?[0-9]+)(\.0)?\s*$"
_BLANKS = " \t\n\v\f\r"

_INT_BOUNDS = {"int": (-(2 ** 31), 2 ** 31 - 1), "smallint": (-(2 ** 15), 2 ** 15 - 1),
               "bigint": (-(2 ** 63), 2 ** 63 - 1)}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_integer_text(c: Column | str, strip_decimal_zero: bool = False) -> Column:
    """Every ASCII space removed, then integer text written in plain decimal, else NULL.

    The sign '+' and leading zeros vanish, '-0' gives '0', and any number of digits is
    kept (the value is never narrowed to a machine integer).  Hyphenated numbers,
    parentheses, '/', letters and fractions give NULL.  With ``strip_decimal_zero`` a
    trailing '.0' (a number that went through a float column) is removed first.
    """
    text = F.translate(_col(c), " ", "")
    if strip_decimal_zero:
        text = F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(text)
    # One pattern decides; what follows is plain text work, since Spark repeats it wherever its result is used.
    body = F.translate(text, _BLANKS + "_", "")
    digits = F.ltrim(body, F.lit("+-0"))
    return F.when(text.rlike(INTEGER_TEXT), F.when(digits == "", F.lit("0"))
                  .when(body.startswith("-"), F.concat(F.lit("-"), digits)).otherwise(digits))


def integer_value(c: Column | str, dtype: str = "int") -> Column:
    """The declared integer a code or measure text stands for, else NULL.

    Accepted: trimmed text of an optional sign and digits, optionally ending in '.0',
    within the range of ``dtype``.  '6441030.0' gives 6441030; 's/d', '1.200', 'uno',
    '6-441' and out-of-range values give NULL.
    """
    return F.regexp_extract(_col(c), INTEGER_CODE, 1).try_cast(dtype)  # text that is none gives '', and so NULL


def integer_fails(c: Column | str, dtype: str = "int") -> Column:
    """True for a present value that does not become an integer of ``dtype``."""
    return _col(c).isNotNull() & integer_value(c, dtype).isNull()
