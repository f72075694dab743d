"""Reports on the download log and on how lines were landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.functions.naming import dataset_slug, snapshot_label
from padron.registries import REGISTRIES
from padron.sources.lines import labelled, read_fetches, read_raw_lines, table_path, union_all


def dataset_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registry name with its folder key."""
    names = read_fetches(spark, tables_dir).select("dataset").distinct()
    return names.select("dataset", dataset_slug("dataset").alias("slug"))


DATASET_SLUGS_SQL = "SELECT DISTINCT dataset, replace(lower(dataset), ' ', '_') AS slug FROM feed_fetches"


def snapshot_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive path label of every good download."""
    good = read_fetches(spark, tables_dir).where(F.col("http_status") == 200)
    return good.select("fetch_id", snapshot_label(dataset_slug("dataset"), F.to_date("fetched_at")).alias("label"))


_MONTHS_SQL = "['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre'," \
              "'noviembre','diciembre']"
SNAPSHOT_LABELS_SQL = (
    "SELECT fetch_id, replace(lower(dataset), ' ', '_') || '/' || strftime(fetched_at, '%Y') || '-' || "
    f"{_MONTHS_SQL}[month(fetched_at)] || '/' || replace(lower(dataset), ' ', '_') || '-' || "
    "strftime(fetched_at, '%d-%m-%Y') || '.csv' AS label FROM feed_fetches WHERE http_status = 200")


def late_landings(spark: SparkSession, tables_dir: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Good downloads stored more than ``max_delay_seconds`` after they started."""
    fetches = read_fetches(spark, tables_dir)
    # Differences of zone-less timestamps: independent of the session time zone.
    delay_us = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at"))
    rows = fetches.where((F.col("http_status") == 200) & F.col("landed_at").isNotNull())
    rows = rows.where(delay_us > F.lit(max_delay_seconds * 1_000_000))
    return rows.select("fetch_id", "dataset", "fetched_at", "landed_at",
                       F.timestamp_diff("SECOND", F.col("fetched_at"), F.col("landed_at")).cast("bigint")
                       .alias("delay_seconds"))


LATE_LANDINGS_SQL = (
    "SELECT fetch_id, dataset, fetched_at, landed_at, CAST(floor(date_diff('microsecond', fetched_at, landed_at) "
    "/ 1000000) AS BIGINT) AS delay_seconds FROM feed_fetches WHERE http_status = 200 AND landed_at IS NOT NULL "
    "AND date_diff('microsecond', fetched_at, landed_at) > CAST(3600000000 AS BIGINT)")


def fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registry: attempts, failures, days with and without a snapshot, rerun days, late landings."""
    fetches = read_fetches(spark, tables_dir).withColumn("day", F.to_date("fetched_at"))
    span = fetches.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days_in_range = F.datediff(F.col("last"), F.col("first")) + 1
    per_day = (fetches.groupBy("dataset", "day")
               .agg(F.count_if(F.col("http_status") == 200).alias("good")))
    daily = per_day.groupBy("dataset").agg(F.count_if(F.col("good") >= 1).alias("days_with_snapshot"),
                                           F.count_if(F.col("good") >= 2).alias("rerun_days"))
    totals = fetches.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("http_status") != 200).alias("failed"),
        F.count_if((F.col("http_status") == 200) & (F.to_date("landed_at") > F.col("day"))).alias("late_landings"))
    return (totals.join(daily, "dataset").crossJoin(span)
            .select("dataset", "attempts", "failed", "days_with_snapshot",
                    (days_in_range - F.col("days_with_snapshot")).cast("bigint").alias("days_without"),
                    "rerun_days", "late_landings"))


FETCH_HEALTH_SQL = """
WITH f AS (SELECT *, CAST(fetched_at AS DATE) AS day FROM feed_fetches),
span AS (SELECT min(day) AS first, max(day) AS last FROM f),
per_day AS (SELECT dataset, day, count(*) FILTER (WHERE http_status = 200) AS good FROM f GROUP BY dataset, day)
SELECT t.dataset, t.attempts, t.failed, d.days_with_snapshot,
       CAST(date_diff('day', span.first, span.last) + 1 - d.days_with_snapshot AS BIGINT) AS days_without,
       d.rerun_days, t.late_landings
FROM (SELECT dataset, count(*) AS attempts, count(*) FILTER (WHERE http_status <> 200) AS failed,
             count(*) FILTER (WHERE http_status = 200 AND CAST(landed_at AS DATE) > day) AS late_landings
      FROM f GROUP BY dataset) t
JOIN (SELECT dataset, count(*) FILTER (WHERE good >= 1) AS days_with_snapshot,
             count(*) FILTER (WHERE good >= 2) AS rerun_days FROM per_day GROUP BY dataset) d USING (dataset)
CROSS JOIN span
"""


def relanded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads whose lines were stored more than once by a restarted landing."""
    frames = []
    for reg in REGISTRIES:
        lines = labelled(read_raw_lines(spark, tables_dir, reg).select("line_id", "fetch_id"), reg)
        per_line = (lines.groupBy("dataset", "fetch_id", "line_id").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > 1))
        frames.append(per_line.groupBy("dataset", "fetch_id").agg(
            F.count(F.lit(1)).alias("repeated_line_ids"), F.sum(F.col("n") - 1).cast("bigint").alias("extra_rows")))
    return union_all(frames)


RELANDED_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{reg.label}' AS dataset, fetch_id, count(*) AS repeated_line_ids, CAST(sum(n - 1) AS BIGINT) "
    f"AS extra_rows FROM (SELECT fetch_id, line_id, count(*) AS n FROM {reg.table} GROUP BY fetch_id, line_id "
    f"HAVING count(*) > 1) GROUP BY fetch_id" for reg in REGISTRIES)


def incomplete_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every good download with what is missing from it, and for a cut-off one the last complete download before it.

    Lines are compared with the number that the registry announced, bytes with the size that the server announced.
    Without either figure nothing can be said (NULL).
    """
    files = spark.read.parquet(table_path(tables_dir, "feed_files")).groupBy("fetch_id").agg(
        F.when(F.count("announced_rows") == F.count("*"), F.sum("announced_rows")).alias("announced_rows"),
        F.sum(F.greatest(F.col("announced_bytes") - F.col("received_bytes"), F.when(
            F.col("announced_bytes").isNotNull(), 0))).alias("missing_bytes"))
    lines = union_all([spark.read.parquet(table_path(tables_dir, r.table)).select("fetch_id", "line_id").distinct()
                       .groupBy("fetch_id").agg(F.count("*").alias("n")) for r in REGISTRIES])
    stored = lines.groupBy("fetch_id").agg(F.sum("n").alias("stored_lines"))
    missing = F.greatest("missing_lines", "missing_bytes")  # leaves out NULLs
    before = Window.partitionBy("dataset").orderBy("fetched_at", "fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    return (read_fetches(spark, tables_dir).where("http_status = 200").join(files, "fetch_id", "left")
            .join(stored, "fetch_id", "left").fillna(0, ["stored_lines"])
            .withColumn("missing_lines", F.col("announced_rows") - F.col("stored_lines"))
            .withColumn("complete", missing <= 0)
            .withColumn("earlier", F.last(F.when(F.col("complete"), F.col("fetch_id")), ignorenulls=True).over(before))
            .select("fetch_id", "dataset", "stored_lines", "announced_rows", "missing_lines", "missing_bytes", "complete",
                    F.when(~F.col("complete"), F.col("earlier")).alias("stand_in_fetch_id")))


_STORED = " UNION ALL ".join(f"SELECT fetch_id, count(DISTINCT line_id) AS n FROM {r.table} GROUP BY 1" for r in REGISTRIES)
INCOMPLETE_DOWNLOADS_SQL = f"""
WITH f AS (SELECT fetch_id, CASE WHEN bool_and(announced_rows IS NOT NULL) THEN sum(announced_rows) END AS announced_rows,
                  sum(CASE WHEN announced_bytes > received_bytes THEN announced_bytes - received_bytes
                           WHEN announced_bytes IS NOT NULL THEN 0 END) AS missing_bytes FROM feed_files GROUP BY 1),
     s AS (SELECT fetch_id, sum(n) AS n FROM ({_STORED}) GROUP BY 1),
     d AS (SELECT l.fetch_id, dataset, fetched_at, coalesce(n, 0) AS stored_lines, announced_rows,
                  announced_rows - coalesce(n, 0) AS missing_lines, missing_bytes
           FROM feed_fetches l LEFT JOIN f ON l.fetch_id = f.fetch_id LEFT JOIN s ON l.fetch_id = s.fetch_id
           WHERE http_status = 200),
     c AS (SELECT *, CASE WHEN missing_lines > 0 OR missing_bytes > 0 THEN false
                          WHEN missing_lines IS NULL AND missing_bytes IS NULL THEN NULL ELSE true END AS complete FROM d)
SELECT fetch_id, dataset, stored_lines::BIGINT, announced_rows::BIGINT, missing_lines::BIGINT, missing_bytes::BIGINT, complete,
       CASE WHEN NOT complete THEN (SELECT arg_max(e.fetch_id, (e.fetched_at, e.fetch_id)) FROM c e WHERE e.complete
            AND e.dataset = c.dataset AND (e.fetched_at, e.fetch_id) < (c.fetched_at, c.fetch_id)) END
FROM c"""
