"""How the category, province and provider counts move from day to day.

On any date each registry stands at its latest kept download.  A download's lines therefore count from its own date
until the registry's next one.  Adding each line on the first date and taking it off on the second leaves, summed up by
date and key, what changed in the counts on that date; lines that stay the same cancel out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.plans.history import numbered_days
from padron.registries import REGISTRIES
from padron.session import run_folder
from padron.sources.daylog import bring_up_to_date, read_steps
from padron.sources.lines import KeptDownloads, labelled, read_fetches, registry_lines, union_all

KEYS = ("categoria", "provincia", "fuente")
#: Name of each count -> the columns that it counts by.
COUNTS = {"categoria": ("categoria",), "provincia_categoria": ("categoria", "provincia"), "fuente": ("fuente",)}
_KEY = "count_name string, categoria string, provincia string, fuente string"
CHANGES_SCHEMA = f"snapshot_date date, {_KEY}, old_count bigint, new_count bigint"
COUNTS_SCHEMA = f"{_KEY}, n bigint"


def _keyed(lines: DataFrame) -> DataFrame:
    """Rows with the three keys and ``n`` as what they add to each count; a count with a NULL key gets nothing."""
    entries = [F.when(F.expr(" and ".join(f"{k} is not null" for k in keys)), F.struct(
        F.lit(name).alias("count_name"), *[(F.col(k) if k in keys else F.lit(None).cast("string")).alias(k)
                                           for k in KEYS])) for name, keys in COUNTS.items()]
    return (lines.select("snapshot_date", "n", F.explode(F.array_compact(F.array(*entries))).alias("key"))
            .select("snapshot_date", "key.*", "n").groupBy("snapshot_date", "count_name", *KEYS)
            .agg(F.sum("n").alias("n")).where("n != 0"))


def _differences(spark: SparkSession, tables_dir: str, kept: KeptDownloads) -> DataFrame:
    """What the lines of the kept downloads add to the counts on their own date and take off on the next one."""
    lines = union_all([labelled(registry_lines(spark, tables_dir, r, "daily", kept, KEYS), r)
                       .select("dataset", "snapshot_date", *KEYS) for r in REGISTRIES])
    counted = (lines.groupBy("dataset", "snapshot_date", *KEYS).agg(F.count("*").alias("n"))
               .join(numbered_days(spark, tables_dir).select("dataset", "snapshot_date", "next_date"),
                     ["dataset", "snapshot_date"]))
    signed = F.array(F.struct(F.col("snapshot_date").alias("day"), F.col("n")),
                     F.struct(F.col("next_date").alias("day"), (-F.col("n")).alias("n")))
    return _keyed(counted.select(*KEYS, F.explode(signed).alias("s")).where("s.day is not null")
                  .select(F.col("s.day").alias("snapshot_date"), *KEYS, "s.n"))


def count_changes_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per date and count that changed: its value on the date before and on this one.

    Changes and current counts are kept in ``out_dir`` (a new folder if not given).  Where they are already, each new
    day is counted from its own lines and those that they replace, and added to the stored counts.
    """
    folder, fetches = out_dir or run_folder(spark, "count-changes"), read_fetches(spark, tables_dir)

    def add(days, before, part):
        if before:
            day = days[0].day
            replaced = (numbered_days(spark, tables_dir).where(F.col("snapshot_date") == day)
                        .select("previous_date", "dataset").collect())
            names = {r.label: r.dataset for r in REGISTRIES}
            pairs = {(names[r.dataset], r.previous_date) for r in replaced}
            earlier = [r.fetch_id for r in KeptDownloads(fetches, True, [d for _, d in pairs if d]).rows
                       if (r.dataset, r.snapshot_date) in pairs]
            moved = _differences(spark, tables_dir, KeptDownloads(fetches, True, fetch_ids=earlier + days[0].fetch_ids))
            moved = moved.where(F.col("snapshot_date") == day).select("count_name", *KEYS, "n", F.lit(0).alias("old"))
            stored = read_steps(spark, before[-1:], "counts", COUNTS_SCHEMA)
            both = moved.unionByName(stored.select("count_name", *KEYS, F.lit(0).alias("n"), F.col("n").alias("old")))
            sums = both.groupBy("count_name", *KEYS).agg(F.sum("old").alias("old_count"), F.sum("n").alias("n"))
            changes = sums.select(F.lit(day).alias("snapshot_date"), "count_name", *KEYS, "old_count",
                                  (F.col("old_count") + F.col("n")).alias("new_count"))
            changes.where("new_count > 0").select("count_name", *KEYS, F.col("new_count").alias("n")).write.parquet(
                f"{part}/counts")
            changes = changes.where("old_count != new_count")
        else:
            so_far = Window.partitionBy("count_name", *KEYS).orderBy("snapshot_date")  # one row for each changed date
            changes = (_differences(spark, tables_dir, KeptDownloads(fetches, daily=True))
                       .withColumn("new_count", F.sum("n").over(so_far))
                       .select("snapshot_date", "count_name", *KEYS, (F.col("new_count") - F.col("n"))
                               .alias("old_count"), "new_count"))
        changes.write.parquet(f"{part}/changes")
        if not before:
            latest = F.max_by("new_count", "snapshot_date").alias("n")
            (spark.read.schema(CHANGES_SCHEMA).parquet(f"{part}/changes").groupBy("count_name", *KEYS).agg(latest)
             .where("n > 0").write.parquet(f"{part}/counts"))

    return read_steps(spark, bring_up_to_date(spark, tables_dir, folder, add), "changes", CHANGES_SCHEMA)
