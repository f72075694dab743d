"""Venue identity across registries: entity clusters, duplicate scoring, samples, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.numbers import integer_value
from padron.operators.components import connected_components
from padron.operators.sampling import stratified_sample
from padron.operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_hitters
from padron.plans.directory import build_venue_directory, directory_rows
from padron.registries import CINEMAS, REGISTRIES
from padron.sources.lines import read_raw_lines, registry_lines, union_all
from padron.sources.tables import run_time


def _node() -> F.Column:
    return F.struct(F.col("dataset"), F.col("line_id"))


def venue_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of current lines sharing a cleaned telephone or a normalised e-mail, transitively."""
    rows = directory_rows(spark, tables_dir).select("dataset", "line_id", "numero_de_telefono", "mail")
    mail = F.lower(F.trim(F.col("mail")))
    node_keys = union_all([
        rows.select(_node().alias("node"), F.concat(F.lit("t:"), F.col("numero_de_telefono")).alias("key")),
        rows.select(_node().alias("node"),
                    F.when(mail.contains("@"), F.concat(F.lit("m:"), mail)).alias("key")),
    ])
    labels = connected_components(node_keys, rows.select(_node().alias("node")))
    return labels.select(F.col("node.dataset").alias("dataset"), F.col("node.line_id").alias("line_id"),
                         F.col("label.dataset").alias("cluster_dataset"),
                         F.col("label.line_id").alias("cluster_line_id"))


def approx_distinct_venues_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct (cod_localidad, nombre, domicilio) venues per exact province."""
    rows = directory_rows(spark, tables_dir).where(F.col("provincia").isNotNull())
    venue = F.xxhash64(F.coalesce(F.col("cod_localidad").cast("string"), F.lit("\u0000")),
                       F.coalesce(F.col("nombre"), F.lit("\u0000")), F.coalesce(F.col("domicilio"), F.lit("\u0000")),
                       F.col("cod_localidad").isNull(), F.col("nombre").isNull(), F.col("domicilio").isNull())
    return approx_distinct_by(rows, ["provincia"], venue, "approx_venues")




def approx_seat_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of integer seat values per province (current cinema snapshot)."""
    lines = registry_lines(spark, tables_dir, CINEMAS, "current", columns=["provincia", "butacas"])
    seats = lines.select("provincia", integer_value("butacas").cast("bigint").alias("seats")).where(
        F.col("provincia").isNotNull() & F.col("seats").isNotNull())
    return approx_quantiles_by(seats, ["provincia"], "seats", {"seats_p50": 0.5, "seats_p90": 0.9})


def frequent_localities(spark: SparkSession, tables_dir: str, min_share: float = 0.02) -> DataFrame:
    """Localities (raw code, trimmed) holding at least ``min_share`` of all stored rows."""
    rows = union_all([read_raw_lines(spark, tables_dir, reg).select(F.trim("cod_loc").alias("cod_loc"))
                      for reg in REGISTRIES])
    return heavy_hitters(rows, "cod_loc", min_share)


def stratified_contact_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                              seed: int = 20240601) -> DataFrame:
    """About ``fraction`` of the directory rows of every province, reproducible by ``seed``."""
    directory = build_venue_directory(spark, tables_dir, run_time(), flags=False)
    sample = stratified_sample(directory, "provincia", "id_centro_cultural", fraction, seed)
    return sample.select("id_centro_cultural", "provincia", "nombre", "numero_de_telefono", "mail", "web")
