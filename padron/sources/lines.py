"""Reading the landed registry lines and choosing which downloads to use.

Every registry download is logged in ``feed_fetches``; its lines sit in the
registry's line table.  A *kept* download is the last good (HTTP 200) one of its
scope: of all time for the current snapshot, or of its calendar day for daily
snapshots.  Kept fetch ids are pushed into the line-table scan as an ``IN``
filter where there is one for each registry or the caller names the days, so Parquet
skips row groups of other downloads; jobs over every day join the kept downloads.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.functions.missing import null_if_missing_sql
from padron.functions.naming import fold_headers
from padron.registries import FETCH_SCHEMA, REGISTRIES, Registry

# Columns that are not registry headers: ids, and the folders of a dated archive.
OWN_COLUMNS = ("line_id", "fetch_id", "dataset_slug", "snapshot_month", "snapshot_date")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir else f"{tables_dir}/{name}.parquet"


def read_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The download log with its declared schema."""
    return spark.read.schema(FETCH_SCHEMA).parquet(table_path(tables_dir, "feed_fetches"))


def stored_headers(spark: SparkSession, tables_dir: str, registry: Registry) -> dict[str, str]:
    """The registry headers of its line table, by folded name; two that fold to one name are an error."""
    names = [c for c in spark.read.parquet(table_path(tables_dir, registry.table)).columns if c not in OWN_COLUMNS]
    return dict(zip(fold_headers(names, registry.table), names))


def read_raw_lines(spark: SparkSession, tables_dir: str, registry: Registry) -> DataFrame:
    """A registry's line table as text under the registry's column names; values untouched.

    Stored headers are matched after folding (``Categoría`` is ``categoria``); a column
    that the registry has and the table lacks is an error.
    """
    table = spark.read.parquet(table_path(tables_dir, registry.table))
    headers = stored_headers(spark, tables_dir, registry)
    if missing := [c for c in registry.columns if c not in headers]:
        raise ValueError(f"{registry.table}: no column {', '.join(missing)}")
    day = ["snapshot_date"] if "snapshot_date" in table.columns else []
    return table.select(F.col("line_id").cast("bigint").alias("line_id"), F.col("fetch_id").cast("bigint")
                        .alias("fetch_id"), *day,
                        *[table[f"`{headers[c]}`"].cast("string").alias(c) for c in registry.columns])


def apply_missing_rule(lines: DataFrame) -> DataFrame:
    """Missing-value tokens become NULL in every text column."""
    return lines.selectExpr(*[
        f"{null_if_missing_sql(f.name)} AS `{f.name}`" if f.dataType.simpleString() == "string" else f"`{f.name}`"
        for f in lines.schema.fields
    ])


def one_per_line(lines: DataFrame) -> DataFrame:
    """Rows sharing a line_id are copies of one line stored twice; keep one.

    Copies are equal in every column, so a plain ``distinct()`` keeps exactly one
    row per line_id.  It plans as a hash aggregation with map-side partial
    de-duplication, where ``dropDuplicates(["line_id"])`` would keep ``first()`` of
    every text column and fall back to a sort-based aggregation.  Column pruning
    still applies: only the columns a job reads are de-duplicated.
    """
    return lines.distinct()


def kept_fetches(fetches: DataFrame, daily: bool = False) -> DataFrame:
    """The last good download per registry (``daily``: per registry and calendar day).

    Latest ``fetched_at`` wins, ties go to the larger ``fetch_id``.  The log has one
    row per download attempt, so this window runs over a small table.
    """
    keys = ["dataset"] + (["snapshot_date"] if daily else [])
    good = (fetches.where(F.col("http_status") == 200)
            .withColumn("snapshot_date", F.to_date("fetched_at")))
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return (good.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
            .select("dataset", "fetch_id", "fetched_at", "snapshot_date"))


class KeptDownloads:
    """The kept downloads of one scope, looked up once and shared by every registry of a job.

    ``days`` and ``fetch_ids`` choose among daily downloads before any line is read; ``until`` leaves
    out whatever was downloaded after that day.
    """

    def __init__(self, fetches: DataFrame, daily: bool = False, days: list | None = None,
                 fetch_ids: list | None = None, until=None):
        self.frame = kept_fetches(fetches if until is None else fetches.where(F.to_date("fetched_at") <= until), daily)
        if days is not None:
            self.frame = self.frame.where(F.col("snapshot_date").isin(days))
        if fetch_ids is not None:
            self.frame = self.frame.where(F.col("fetch_id").isin(fetch_ids))
        self.rows = None if daily and days is None and fetch_ids is None else self.frame.collect()

    def restrict(self, lines: DataFrame, registry: Registry) -> DataFrame:
        """Lines of the registry's kept downloads, with the download's ``snapshot_date``.

        Lines read from the dated archive already carry ``snapshot_date`` as a
        partition column; the kept days are then also filtered on it, so only
        their folders are listed and read.  A single kept download gives its date as a
        constant, without a join.
        """
        dated = "snapshot_date" in lines.columns
        mine = self.frame.where(F.col("dataset") == registry.dataset).select("fetch_id", "snapshot_date")
        if self.rows is not None:
            rows = [r for r in self.rows if r.dataset == registry.dataset]
            lines = lines.where(F.col("fetch_id").isin([r.fetch_id for r in rows]))
            if dated:
                return lines.where(F.col("snapshot_date").isin(sorted({r.snapshot_date for r in rows})))
            if len(rows) <= 1:
                return lines.withColumn("snapshot_date", F.lit(rows[0].snapshot_date if rows else None).cast("date"))
        return lines.join(mine, ["fetch_id", "snapshot_date"] if dated else ["fetch_id"])


def kept_downloads(spark: SparkSession, tables_dir: str, scope: str, days: list | None = None) -> KeptDownloads | None:
    """Kept downloads for ``scope`` ('current' or 'daily'); None for 'all'."""
    if scope == "all":
        return None
    return KeptDownloads(read_fetches(spark, tables_dir), scope == "daily", days)


def registry_lines(spark: SparkSession, tables_dir: str, registry: Registry, scope: str = "all",
                   fetches: DataFrame | KeptDownloads | None = None, columns=None) -> DataFrame:
    """Lines of one registry after the missing rule, one row per line_id.

    ``scope`` is ``'all'`` (every download), ``'current'`` (the last good download)
    or ``'daily'`` (the last good download of each day, with ``snapshot_date``).
    ``fetches`` may be a shared ``KeptDownloads`` lookup of the same scope.
    ``columns`` names the registry columns the caller uses (those the registry has
    are kept, with line_id and fetch_id); they are projected before de-duplication
    so that the scan and the shuffle carry nothing else.
    """
    lines = read_raw_lines(spark, tables_dir, registry)
    if columns is not None:
        dated = ["snapshot_date"] if "snapshot_date" in lines.columns else []
        lines = lines.select("line_id", "fetch_id", *dated, *[c for c in registry.columns if c in set(columns)])
    elif "snapshot_date" in lines.columns:
        lines = lines.select("line_id", "fetch_id", "snapshot_date", *registry.columns)
    if scope != "all":
        if not isinstance(fetches, KeptDownloads):
            fetches = KeptDownloads(fetches if fetches is not None else read_fetches(spark, tables_dir),
                                    daily=(scope == "daily"))
        lines = fetches.restrict(lines, registry)
    return one_per_line(apply_missing_rule(lines))


def labelled(lines: DataFrame, registry: Registry) -> DataFrame:
    """Add the registry's short label as ``dataset`` and its directory position."""
    return lines.withColumn("dataset", F.lit(registry.label)).withColumn("registry_order", F.lit(registry.order))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def all_registry_lines(spark: SparkSession, tables_dir: str, columns: list[str], scope: str = "all",
                       registries: tuple = REGISTRIES) -> DataFrame:
    """``dataset``, ``line_id`` and the named columns of every registry, NULL where absent."""
    fetches = kept_downloads(spark, tables_dir, scope)
    frames = []
    for reg in registries:
        lines = registry_lines(spark, tables_dir, reg, scope, fetches, columns)
        present = set(lines.columns)
        cols = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
        extra = ["snapshot_date"] if scope == "daily" else []
        frames.append(labelled(lines, reg).select("dataset", "registry_order", "line_id", "fetch_id",
                                                  *extra, *cols))
    return union_all(frames)
