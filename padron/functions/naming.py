"""Names: header folding, registry slugs and archive labels."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case Spanish month names, January to December, used in archive folder names.
SPANISH_MONTHS = ("enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre",
                  "octubre", "noviembre", "diciembre")


def fold_header(name: str) -> str:
    """Lower-case, decompose (NFKD) and drop combining marks; spaces and punctuation stay."""
    decomposed = unicodedata.normalize("NFKD", name.lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def fold_headers(names: list[str] | tuple[str, ...], where: str = "table") -> list[str]:
    """Fold every header; two headers folding to one name are an error."""
    folded = [fold_header(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, folded):
        if new in seen:
            raise ValueError(f"{where}: headers {seen[new]!r} and {raw!r} both fold to {new!r}")
        seen[new] = raw
    return folded


def dataset_slug(c: Column | str) -> Column:
    """Registry folder key: lower case, each space made '_', accents kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(F.lower(col), " ", "_")


def _month_names() -> Column:
    return F.array(*[F.lit(m) for m in SPANISH_MONTHS])


def snapshot_month(d: Column | str) -> Column:
    """'<yyyy>-<Spanish month>' of a date, e.g. '2024-mayo'."""
    day = F.col(d) if isinstance(d, str) else d
    return F.concat(F.date_format(day, "yyyy"), F.lit("-"), F.element_at(_month_names(), F.month(day)))


def snapshot_label(slug: Column | str, d: Column | str) -> Column:
    """Archive path label '<slug>/<yyyy>-<month>/<slug>-<dd>-<MM>-<yyyy>.csv'."""
    s = F.col(slug) if isinstance(slug, str) else slug
    day = F.col(d) if isinstance(d, str) else d
    return F.concat(s, F.lit("/"), snapshot_month(day), F.lit("/"), s, F.lit("-"),
                    F.date_format(day, "dd-MM-yyyy"), F.lit(".csv"))
