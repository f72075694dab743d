"""Filling missing seat figures before summing cinema capacity.

Seats scale with screens, and the seats-per-screen ratio differs by province and
operator type.  The model is the median seats-per-screen ratio of lines that have
both figures, learned per (province, operator type) where a group has enough
lines, else per province, else over all lines.  Medians come from mergeable
quantile summaries, so learning is one aggregation per level; applying the model
is a join of the lines with the (small) per-group ratio tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.numbers import integer_value
from padron.registries import CINEMAS
from padron.session import run_folder
from padron.sources.lines import registry_lines

MIN_GROUP_LINES = 3


def seat_features(lines: DataFrame) -> DataFrame:
    """provincia, tipo_gestion, screens and seats (integers, NULL when not integer text)."""
    return lines.select("line_id", "provincia", "tipo_gestion",
                        integer_value("pantallas").cast("bigint").alias("screens"),
                        integer_value("butacas").cast("bigint").alias("seats"))


def fit_seat_model(features: DataFrame, min_lines: int = MIN_GROUP_LINES) -> dict[str, DataFrame]:
    """Median seats-per-screen ratio per (province, operator), per province and overall."""
    train = features.where((F.col("screens") > 0) & (F.col("seats") > 0)).withColumn(
        "ratio", F.col("seats") / F.col("screens"))
    med = F.percentile_approx("ratio", 0.5, 10000)
    return {
        "group": train.groupBy("provincia", "tipo_gestion").agg(med.alias("r_group"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_lines).drop("n"),
        "province": train.groupBy("provincia").agg(med.alias("r_province"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_lines).drop("n"),
        "overall": train.agg(med.alias("r_overall")),
    }


def impute_seats(features: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Adds ``seats_filled`` (observed seats, else screens x learned ratio) and ``imputed``."""
    joined = (features.join(model["group"], ["provincia", "tipo_gestion"], "left")
              .join(model["province"], ["provincia"], "left")
              .crossJoin(model["overall"]))
    ratio = F.coalesce("r_group", "r_province", "r_overall")
    guess = F.when(F.col("screens") > 0, F.round(F.col("screens") * ratio).cast("bigint"))
    return (joined.withColumn("imputed", F.col("seats").isNull() & guess.isNotNull())
            .withColumn("seats_filled", F.coalesce(F.col("seats"), guess))
            .drop("r_group", "r_province", "r_overall"))


def seat_count_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province of the current cinema snapshot: screens, observed seats, imputed lines and seats with fills."""
    lines = registry_lines(spark, tables_dir, CINEMAS, "current",
                           columns=["provincia", "tipo_gestion", "pantallas", "butacas"])
    folder = run_folder(spark, "seat_features")
    seat_features(lines).write.parquet(folder)
    features = spark.read.parquet(folder)  # read by three model levels and the fill; computed once
    filled = impute_seats(features, fit_seat_model(features))
    return (filled.where(F.col("provincia").isNotNull()).groupBy("provincia").agg(
        F.coalesce(F.sum("screens"), F.lit(0)).cast("bigint").alias("cantidad_de_pantallas"),
        F.coalesce(F.sum("seats"), F.lit(0)).cast("bigint").alias("cantidad_de_butacas"),
        F.count_if("imputed").alias("lineas_imputadas"),
        F.coalesce(F.sum("seats_filled"), F.lit(0)).cast("bigint").alias("cantidad_de_butacas_estimada")))
