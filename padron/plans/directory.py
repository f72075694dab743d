"""The venue directory (centros_cultura): every registry line, conformed and cleaned.

Per registry the current snapshot is read (or, for backfills, each day's kept
download), headers are folded and mapped, the 13 conformed columns are cleaned
into 12 typed columns, and the registries are stacked as libraries, cinemas,
museums.  Cleaning is one projection; the only shuffles are the per-line
de-duplication and the id assignment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.numbers import integer_fails
from padron.operators.cleaning import DIRECTORY_COLUMNS, clean_venues
from padron.operators.conform import conform_registry
from padron.operators.contracts import Contract
from padron.operators.ids import with_ids_refused_last
from padron.registries import CONFORMED_COLUMNS, HEADER_RENAMES, REGISTRIES
from padron.sources.lines import KeptDownloads, kept_downloads, labelled, registry_lines, union_all

# Source text columns whose failed integer conversion the table contract reports.
INTEGER_SOURCES = {"cod_localidad": "cod_loc", "id_provincia": "idprovincia", "id_departamento": "iddepartamento"}

TABLE_COLUMNS = ("id_centro_cultural",) + DIRECTORY_COLUMNS + ("fecha_carga",)


# Raw columns that feed the conformed ones (before header renames).
CONFORM_SOURCES = CONFORMED_COLUMNS + tuple(old for old, _ in HEADER_RENAMES)


def conformed_lines(spark: SparkSession, tables_dir: str, scope: str = "current",
                    registries: tuple = REGISTRIES, extra: tuple = (), days: list | None = None,
                    kept: KeptDownloads | None = None) -> DataFrame:
    """Conformed 13-column lines of every registry with dataset, order, line_id (and snapshot_date).

    ``extra`` raw columns (e.g. ``fuente``) are carried along unchanged.  ``kept`` names other
    downloads of the same scope to read.
    """
    fetches = kept or kept_downloads(spark, tables_dir, scope, days)
    frames = []
    for reg in registries:
        lines = labelled(registry_lines(spark, tables_dir, reg, scope, fetches, CONFORM_SOURCES + tuple(extra)),
                         reg)
        keep = (["dataset", "registry_order", "line_id"] + (["snapshot_date"] if scope == "daily" else [])
                + [F.col(c) if c in lines.columns else F.lit(None).cast("string").alias(c) for c in extra])
        frames.append(conform_registry(lines, where=reg.table, keep=keep))
    return union_all(frames)


def directory_rows(spark: SparkSession, tables_dir: str, scope: str = "current", flags: bool = False,
                   registries: tuple = REGISTRIES, days: list | None = None,
                   kept: KeptDownloads | None = None) -> DataFrame:
    """Cleaned directory rows (no id yet) with dataset, registry_order, line_id.

    With ``flags`` the rows also carry ``_bad_<column>`` for code values that did
    not become an integer, which the table contract reports.
    """
    conformed = conformed_lines(spark, tables_dir, scope, registries, days=days, kept=kept)
    keep = ["dataset", "registry_order", "line_id"] + (["snapshot_date"] if scope == "daily" else [])
    if flags:
        keep += [integer_fails(src).alias(f"_bad_{dst}") for dst, src in INTEGER_SOURCES.items()]
    return clean_venues(conformed, keep=keep)


def with_directory_ids(rows: DataFrame, start: int = 1, refusing: Contract | None = None) -> DataFrame:
    """Number rows from ``start`` in directory order: registry (libraries, cinemas, museums), line_id."""
    return with_ids_refused_last(rows, ["registry_order", "line_id"], "id_centro_cultural", start, refusing)


def build_venue_directory(spark: SparkSession, tables_dir: str, load_time: str, start: int = 1,
                          flags: bool = True, kept: KeptDownloads | None = None,
                          refusing: Contract | None = None) -> DataFrame:
    """The centros_cultura frame: id, 12 directory columns, fecha_carga (+ contract flags).

    Rows that break a column check of ``refusing`` are numbered after all others and marked ``refused``.
    """
    rows = with_directory_ids(directory_rows(spark, tables_dir, "current", flags=flags, kept=kept), start, refusing)
    extra = [c for c in rows.columns if c.startswith("_bad_") or c == "refused"] + ["dataset", "line_id"]
    return rows.select("id_centro_cultural", *DIRECTORY_COLUMNS,
                       F.lit(load_time).cast("timestamp_ntz").alias("fecha_carga"), *extra)


def table_view(frame: DataFrame) -> DataFrame:
    """Only the table's own columns."""
    return frame.select(*TABLE_COLUMNS)


def clean_registry_frame(raw: DataFrame, registry, flags: bool = False) -> DataFrame:
    """Directory rows of one registry frame read from any source (e.g. a CSV file)."""
    lines = labelled(raw, registry)
    keep = ["dataset", "registry_order"] + (["line_id"] if "line_id" in raw.columns else [])
    conformed = conform_registry(lines, where=registry.table, keep=keep)
    return clean_venues(conformed, keep=keep)
