"""The counts table (cantidades) and its parts.

Category totals and (province, category) counts come from the cleaned directory;
provider counts come from the raw ``fuente`` of the same current lines.  The
table places each category total beside every province count of that category
and repeats the pair for every provider: a product of two aggregates, whose
sizes are the number of observed pairs and of providers, never of raw lines.
Spark chooses the product's strategy from the measured aggregate sizes
(broadcast nested loop when one side is small, a partitioned product otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.operators.contracts import Contract
from padron.operators.ids import with_ids_refused_last
from padron.plans.directory import directory_rows
from padron.registries import REGISTRIES
from padron.sources.lines import KeptDownloads, kept_downloads, registry_lines, union_all

COUNTS_COLUMNS = ("id_cantidad", "categoria", "cantidad_registros_categoria", "provincia",
                  "cantidad_registros_prov_categ", "fuente", "cantidad_registros_fuente", "fecha_carga")


def count_by(frame: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows per key combination, NULL keys left out, keys compared exactly."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return frame.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def category_counts(directory: DataFrame, by: tuple = ()) -> DataFrame:
    return count_by(directory, [*by, "categoria"], "cantidad_registros_categoria")


def province_category_counts(directory: DataFrame, by: tuple = ()) -> DataFrame:
    return count_by(directory, [*by, "provincia", "categoria"], "cantidad_registros_prov_categ")


def raw_sources(spark: SparkSession, tables_dir: str, scope: str = "current",
                kept: KeptDownloads | None = None) -> DataFrame:
    """``fuente`` of every raw line of the three registries, before any cleaning."""
    fetches = kept or kept_downloads(spark, tables_dir, scope)
    extra = ["snapshot_date"] if scope == "daily" else []
    return union_all([registry_lines(spark, tables_dir, reg, scope, fetches, ["fuente"]).select(*extra, "fuente")
                      for reg in REGISTRIES])


def source_counts_of(sources: DataFrame, by: tuple = ()) -> DataFrame:
    return count_by(sources, [*by, "fuente"], "cantidad_registros_fuente")


def category_province_join(categories: DataFrame, pairs: DataFrame, by: tuple = ()) -> DataFrame:
    """Each category total beside every province count of that category (inner join)."""
    return (categories.join(pairs, [*by, "categoria"], "inner")
            .select(*by, "categoria", "cantidad_registros_categoria", "provincia", "cantidad_registros_prov_categ"))


def counts_product(joined: DataFrame, sources: DataFrame, by: tuple = ()) -> DataFrame:
    """Every (category, province) row repeated for every provider."""
    product = joined.join(sources, list(by), "inner") if by else joined.crossJoin(sources)
    return product.select(*by, "categoria", "cantidad_registros_categoria", "provincia",
                          "cantidad_registros_prov_categ", "fuente", "cantidad_registros_fuente")


def category_province_totals(directory: DataFrame, by: tuple = ()) -> DataFrame:
    """Each category total beside every province count of that category, from one aggregation.

    Rows are counted once per (category, province) -- NULL province included --
    and the category total is a window sum over that small aggregate (one row per
    observed pair), taken before the pairs without a province are dropped.  The
    directory is scanned and shuffled once and no join is needed.
    """
    groups = (directory.where(F.col("categoria").isNotNull()).groupBy(*by, "categoria", "provincia")
              .agg(F.count(F.lit(1)).alias("_n")))
    total = F.sum("_n").over(Window.partitionBy(*by, "categoria"))
    return (groups.withColumn("cantidad_registros_categoria", total.cast("bigint"))
            .where(F.col("provincia").isNotNull())
            .select(*by, "categoria", "cantidad_registros_categoria", "provincia",
                    F.col("_n").cast("bigint").alias("cantidad_registros_prov_categ")))


def counts_rows(spark: SparkSession, tables_dir: str, scope: str = "current",
                directory: DataFrame | None = None, kept: KeptDownloads | None = None) -> DataFrame:
    """The counts product without ids (per ``snapshot_date`` when ``scope='daily'``).

    ``directory`` may be an already built (e.g. staged) directory of the same
    scope, so that its lines are not read and cleaned a second time.
    """
    by = ("snapshot_date",) if scope == "daily" else ()
    directory = directory if directory is not None else directory_rows(spark, tables_dir, scope, kept=kept)
    joined = category_province_totals(directory, by)
    return counts_product(joined, source_counts_of(raw_sources(spark, tables_dir, scope, kept), by), by)


def build_registry_counts(spark: SparkSession, tables_dir: str, load_time: str, start: int = 1,
                          directory: DataFrame | None = None, kept: KeptDownloads | None = None,
                          refusing: Contract | None = None) -> DataFrame:
    """The cantidades frame, ids in order: category total desc, categoria, provincia, provider count desc, fuente.

    Rows that break a column check of ``refusing`` are numbered after all others and marked ``refused``.
    """
    rows = counts_rows(spark, tables_dir, "current", directory, kept)
    order = [F.col("cantidad_registros_categoria").desc(), F.col("categoria"), F.col("provincia"),
             F.col("cantidad_registros_fuente").desc(), F.col("fuente")]
    return (with_ids_refused_last(rows, order, "id_cantidad", start, refusing)
            .withColumn("fecha_carga", F.lit(load_time).cast("timestamp_ntz"))
            .select(*COUNTS_COLUMNS, *["refused"] if refusing else []))
