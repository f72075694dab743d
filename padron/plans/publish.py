"""Publishing the tables: checked, staged and switched refreshes and the daily run.

Each table is built, written to a fresh folder beside the live one (which also
fixes its ids and cuts the lineage), checked from that staged copy, and switched
only when it has no violation.  Tables are independent: one refused table does
not stop the others.  One load time serves the whole run, and ids continue from
the last id the table ever issued.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.contracts import (
    CANTIDADES,
    CENTROS_CULTURA,
    INFO_CINES_PROVINCIA,
    ContractViolation,
    valid_rows,
)
from padron.operators.ids import with_consecutive_ids
from padron.plans.capacity import build_capacity
from padron.plans.counts import build_registry_counts
from padron.plans.directory import TABLE_COLUMNS, build_venue_directory
from padron.registries import CINEMAS
from padron.session import run_folder, shared_dir
from padron.sources import jdbc as jdbc_sink
from padron.sources.csvfiles import read_registry_csv, write_registry_csv
from padron.sources.landing import land_snapshots
from padron.sources.lines import registry_lines
from padron.sources.tables import (
    declare_tables,
    last_issued_id,
    refresh_table,
    replace_plain_table,
    run_time,
    stage_beside,
    switch_to,
)

BUILDERS = ((CENTROS_CULTURA, build_venue_directory), (CANTIDADES, build_registry_counts),
            (INFO_CINES_PROVINCIA, build_capacity))


def fresh_database(spark: SparkSession, prefix: str = "tablas_cultura") -> tuple[str, str]:
    """A new namespace name and its folder under the shared folder."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}", run_folder(spark, "catalog")


def full_refresh(spark: SparkSession, tables_dir: str, database: str | None = None, root: str | None = None,
                 load_time: str | None = None) -> DataFrame:
    """Land, build, check all three tables, then switch each clean one.

    Landing covers every kept day that the archive lacks or holds from an older
    download; the tables are built from the archive, of which only the current days'
    folders are read.  The directory is staged
    first and the counts table is built from the staged copy, so the registry
    lines are read and cleaned once.  Returns one row per table: table_name,
    rows_staged, violations, loaded.
    """
    if database is None:
        database, root = fresh_database(spark)
    root = root or shared_dir(spark)
    lt = load_time or run_time()
    landing = f"{root.rstrip('/')}/landing"
    land_snapshots(spark, tables_dir, landing)
    declare_tables(spark, database, root)
    tables_dir = landing  # build from the dated archive: only the current days' folders are read

    def staged(contract, build, **options):
        start = last_issued_id(spark, database, contract.table) + 1
        return stage_beside(spark, database, contract, build(spark, tables_dir, lt, start=start, **options))

    directory = staged(CENTROS_CULTURA, build_venue_directory)
    loads = [directory, staged(CANTIDADES, build_registry_counts, directory=directory.built),
             staged(INFO_CINES_PROVINCIA, build_capacity)]
    for load in loads:
        if not load.violations:
            switch_to(spark, database, load)
    return spark.createDataFrame([(x.contract.table, x.rows, x.violations, not x.violations) for x in loads],
                                 "table_name string, rows_staged bigint, violations bigint, loaded boolean")


def valid_and_numbered(frame: DataFrame, contract, start: int) -> DataFrame:
    """The frame's rows that break no column check, in the same order, numbered from ``start``."""
    rows = valid_rows(frame, contract).withColumnRenamed(contract.key, "_order")
    return with_consecutive_ids(rows, ["_order"], contract.key, start).drop("_order")


def load_table(spark: SparkSession, database: str, contract, frame: DataFrame) -> DataFrame:
    """Replace the table's rows with ``frame``, or, if that is refused, with its rows that break no rule.

    ``frame`` is numbered from the id after the last one issued; a refused frame uses up none.
    """
    staged = stage_beside(spark, database, contract, frame)
    try:
        return switch_to(spark, database, staged)
    except ContractViolation:
        start = last_issued_id(spark, database, contract.table) + 1
        return refresh_table(spark, database, contract, valid_and_numbered(staged.built, contract, start))


def table_refresh(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Refresh centros_cultura with the directory; the table as read back.

    The whole directory is offered first.  With any violation it is refused, the table keeps its rows, and
    the rows without violations are loaded instead.
    """
    if database is None:
        database, root = fresh_database(spark)
        declare_tables(spark, database, root)
    start = last_issued_id(spark, database, CENTROS_CULTURA.table) + 1
    frame = build_venue_directory(spark, tables_dir, run_time(), start=start)
    return load_table(spark, database, CENTROS_CULTURA, frame).select(*TABLE_COLUMNS)


def reload_continues_ids(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Load the directory twice into one table; the second load's ids continue the sequence."""
    if database is None:
        database, root = fresh_database(spark)
        declare_tables(spark, database, root)
    table_refresh(spark, tables_dir, database)
    return table_refresh(spark, tables_dir, database)


def views_over_counts(spark: SparkSession, tables_dir: str, view: str) -> DataFrame:
    """Build and load cantidades in a new namespace and read one of its views."""
    database, root = fresh_database(spark)
    declare_tables(spark, database, root)
    load_table(spark, database, CANTIDADES, build_registry_counts(spark, tables_dir, run_time()))
    return spark.table(f"`{database}`.`{view}`")


def category_count_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views_over_counts(spark, tables_dir, "cantidad_registros_categoria")


def source_count_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views_over_counts(spark, tables_dir, "cantidad_registros_fuente")


def province_category_count_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views_over_counts(spark, tables_dir, "cantidad_registros_prov_categ")


def csv_table_refresh(spark: SparkSession, tables_dir: str, database: str | None = None,
                      csv_folder: str | None = None) -> DataFrame:
    """Refresh a staging table from the current cinema file, raw headers and values, nothing cleaned.

    The current cinema snapshot is exported as a registry CSV file, then read back
    with a declared all-text schema and written into the staging table, replacing
    its rows.
    """
    if database is None:
        database, _ = fresh_database(spark, "staging")
    csv_folder = csv_folder or run_folder(spark, "cinema_csv")
    lines = registry_lines(spark, tables_dir, CINEMAS, "current").drop("fetch_id", "snapshot_date")
    write_registry_csv(lines, csv_folder)
    raw = read_registry_csv(spark, csv_folder)
    raw = raw.withColumn("line_id", raw["line_id"].cast("bigint"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{run_folder(spark, database)}'")
    return replace_plain_table(spark, database, "salas_de_cine", raw)


def jdbc_refresh(spark: SparkSession, tables_dir: str, url: str | None = None,
                 table: str = "TABLAS_CULTURA.CENTROS_CULTURA") -> DataFrame:
    """Write the directory to a schema-qualified JDBC table (emptied first); the rows read back.

    Without ``url`` an in-process embedded database is used, seen only by this
    process.  A frame with violations is not written; its rows without violations are written instead.
    """
    url = url or f"jdbc:derby:memory:padron_{uuid.uuid4().hex[:10]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby") else {}
    frame = build_venue_directory(spark, tables_dir, run_time())
    jdbc_sink.ensure_jdbc_table(frame, CENTROS_CULTURA, url, table, props)
    try:
        jdbc_sink.jdbc_refresh(frame, CENTROS_CULTURA, url, table, props)
    except ContractViolation:
        jdbc_sink.jdbc_refresh(valid_and_numbered(frame, CENTROS_CULTURA, 1), CENTROS_CULTURA, url, table, props)
    back = jdbc_sink.read_jdbc(spark, url, table, props, key=CENTROS_CULTURA.key)
    return back.select(*[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c)
                         for c in TABLE_COLUMNS]).withColumn("fecha_carga",
                                                             F.col("fecha_carga").cast("timestamp_ntz"))


def publish(spark: SparkSession, tables_dir: str, contract, build, database: str | None = None,
            load_time: str | None = None) -> DataFrame:
    """Build one table, stage it, check it and switch it when clean; the staged rows.

    The rows are returned as built, whether or not the load went through; the live
    table changes only when the checks pass.
    """
    root = shared_dir(spark)
    if database is None:
        database, root = fresh_database(spark)
    declare_tables(spark, database, root)
    start = last_issued_id(spark, database, contract.table) + 1
    staged = stage_beside(spark, database, contract, build(spark, tables_dir, load_time or run_time(), start=start))
    if not staged.violations:
        switch_to(spark, database, staged)
    return staged.built.select(*contract.types.keys())


def venue_directory(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Build, check and refresh centros_cultura; the directory rows built."""
    return publish(spark, tables_dir, CENTROS_CULTURA, build_venue_directory, database)


def registry_counts(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Build, check and refresh cantidades; the counts rows built."""
    return publish(spark, tables_dir, CANTIDADES, build_registry_counts, database)


def capacity_by_province(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Build, check and refresh info_cines_provincia; the capacity rows built."""
    return publish(spark, tables_dir, INFO_CINES_PROVINCIA, build_capacity, database)
