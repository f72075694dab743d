"""Checking the built tables against their contracts before any load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.contracts import (
    CANTIDADES,
    CENTROS_CULTURA,
    INFO_CINES_PROVINCIA,
    contract_report,
    row_violations,
    trimmed_length,
)
from padron.plans import sqlparts as q
from padron.plans.capacity import build_capacity
from padron.plans.counts import build_registry_counts
from padron.plans.directory import build_venue_directory
from padron.session import run_folder
from padron.sources.lines import union_all
from padron.sources.tables import run_time


def load_contract_report(spark: SparkSession, tables_dir: str, load_time: str | None = None) -> DataFrame:
    """One row per (table, rule, column) check of the three built tables, zeros included."""
    lt = load_time or run_time()
    directory = build_venue_directory(spark, tables_dir, lt)
    return union_all([
        contract_report(directory, CENTROS_CULTURA),
        contract_report(build_registry_counts(spark, tables_dir, lt, directory=directory), CANTIDADES),
        contract_report(build_capacity(spark, tables_dir, lt), INFO_CINES_PROVINCIA),
    ])


def quarantine_invalid_venues(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ids and sorted 'rule:column' reasons of directory rows breaking a column check.

    The whole rows are written apart from the table, to ``out_dir``, since a refused load leaves no other copy.
    """
    directory = build_venue_directory(spark, tables_dir, run_time())
    bad = row_violations(directory, CENTROS_CULTURA)
    folder = out_dir or run_folder(spark, "quarantine")
    bad.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).select(CENTROS_CULTURA.key, "reasons")


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row id, column) for every required directory column that is NULL."""
    directory = build_venue_directory(spark, tables_dir, run_time(), flags=False)
    cells = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in CENTROS_CULTURA.not_null])
    return (directory.select("id_centro_cultural", F.explode(F.array_compact(cells)).alias("column_name")))


def over_length_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row id, column, trimmed length) for directory values longer than their declared maximum."""
    directory = build_venue_directory(spark, tables_dir, run_time(), flags=False)
    cells = F.array(*[F.when(trimmed_length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                                             trimmed_length(c).alias("length")))
                      for c, n in CENTROS_CULTURA.max_length.items()])
    return (directory.select("id_centro_cultural", F.explode(F.array_compact(cells)).alias("v"))
            .select("id_centro_cultural", "v.column_name", F.col("v.length").cast("int").alias("length")))


DIRECTORY_WITH_IDS_SQL = (f"SELECT row_number() OVER (ORDER BY registry_order, line_id) AS id_centro_cultural, * "
                          f"FROM ({q.cleaned()})")

NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT id_centro_cultural, '{c}' AS column_name FROM ({DIRECTORY_WITH_IDS_SQL}) WHERE {c} IS NULL"
    for c in CENTROS_CULTURA.not_null)

OVER_LENGTH_VALUES_SQL = " UNION ALL ".join(
    f"SELECT id_centro_cultural, '{c}' AS column_name, CAST(length(rtrim({c})) AS INTEGER) AS length "
    f"FROM ({DIRECTORY_WITH_IDS_SQL}) WHERE length(rtrim({c})) > {n}" for c, n in CENTROS_CULTURA.max_length.items())


def _reasons_sql() -> str:
    parts = [f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in CENTROS_CULTURA.not_null]
    parts += [f"CASE WHEN length(rtrim({c})) > {n} THEN 'max_length:{c}' END"
              for c, n in CENTROS_CULTURA.max_length.items()]
    parts += [f"CASE WHEN bad_{c} THEN 'integer:{c}' END" for c in CENTROS_CULTURA.integer]
    return f"list_sort(list_distinct(list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL)))"


QUARANTINE_INVALID_VENUES_SQL = (
    f"SELECT id_centro_cultural, reasons FROM (SELECT id_centro_cultural, {_reasons_sql()} AS reasons "
    f"FROM ({DIRECTORY_WITH_IDS_SQL})) WHERE len(reasons) > 0")


def _report_rows(table: str, checks: list[tuple[str, str, str]], source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{col}' AS column_name, "
        f"CAST(coalesce(sum(CASE WHEN {pred} THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM ({source})"
        for rule, col, pred in checks)


def _counts_sql() -> str:
    from padron.plans.summaries import CATEGORY_PROVINCE_JOIN_SQL, SOURCE_COUNTS_SQL
    return f"SELECT 1 AS id_cantidad, * FROM ({CATEGORY_PROVINCE_JOIN_SQL}) CROSS JOIN ({SOURCE_COUNTS_SQL})"


def _capacity_checks_sql() -> str:
    from padron.plans.summaries import capacity_sql
    from padron.registries import CINEMAS
    cap = f"SELECT 1 AS id_provincia, * FROM ({capacity_sql()})"
    raw = f"SELECT * FROM ({q.lines(CINEMAS, 'current')}) WHERE provincia IS NOT NULL"
    checks = [("not_null", c, f"{c} IS NULL") for c in INFO_CINES_PROVINCIA.not_null]
    checks += [("max_length", c, f"length(rtrim({c})) > {n}") for c, n in INFO_CINES_PROVINCIA.max_length.items()]
    ints = [("integer", "cantidad_de_pantallas", q.integer_fails("pantallas")),
            ("integer", "cantidad_de_butacas", q.integer_fails("butacas"))]
    return (_report_rows("info_cines_provincia", checks, cap) + " UNION ALL " +
            _report_rows("info_cines_provincia", ints, raw) + " UNION ALL " +
            "SELECT 'info_cines_provincia', 'primary_key', 'id_provincia', CAST(0 AS BIGINT)")


def _load_contract_report_sql() -> str:
    cc = [("not_null", c, f"{c} IS NULL") for c in CENTROS_CULTURA.not_null]
    cc += [("max_length", c, f"length(rtrim({c})) > {n}") for c, n in CENTROS_CULTURA.max_length.items()]
    cc += [("integer", c, f"bad_{c}") for c in CENTROS_CULTURA.integer]
    ca = [("not_null", c, f"{c} IS NULL") for c in CANTIDADES.not_null]
    ca += [("max_length", c, f"length(rtrim({c})) > {n}") for c, n in CANTIDADES.max_length.items()]
    return " UNION ALL ".join([
        _report_rows("centros_cultura", cc, q.cleaned()),
        "SELECT 'centros_cultura', 'primary_key', 'id_centro_cultural', CAST(0 AS BIGINT)",
        _report_rows("cantidades", ca, _counts_sql()),
        "SELECT 'cantidades', 'primary_key', 'id_cantidad', CAST(0 AS BIGINT)",
        _capacity_checks_sql(),
    ])


LOAD_CONTRACT_REPORT_SQL = _load_contract_report_sql()
