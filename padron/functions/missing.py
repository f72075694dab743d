"""Missing-value tokens of the registry files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "missing" in the registry CSV files (the empty field and the
# usual NA spellings).  Matched exactly: case-sensitive and untrimmed.
MISSING_TOKENS = ("", "NA", "N/A", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "NaN", "nan", "-nan", "-NaN", "<NA>",
                  "n/a", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


_TOKEN_LIST = ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in MISSING_TOKENS)


def null_if_missing_sql(name: str) -> str:
    """The same rule as a SQL expression over column ``name`` (one parse instead of many calls)."""
    quoted = "`" + name.replace("`", "``") + "`"
    return f"CASE WHEN {quoted} IN ({_TOKEN_LIST}) THEN NULL ELSE {quoted} END"


def null_if_missing(c: Column | str) -> Column:
    """NULL when the field is a missing-value token, else the field unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(*MISSING_TOKENS), col)
