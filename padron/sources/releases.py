"""Releases: all tables of a run published together, with a way back.

The rows of every release lie in one table for each contract (``<table>_releases``), partitioned by release.  What users
read are views that show the live release only.  Which one that is stands in the table ``releases``, beside the size,
ids and fingerprint of every release ever made.  That table is replaced by a single catalog statement, so all views
switch at once and a reader never sees tables of different runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from padron.operators.contracts import CONTRACTS, assert_clean
from padron.session import drop_written, made_here, new_folder
from padron.sources.tables import VIEWS, Staged, _join, _quote, loads_folder

SCHEMA = ("release bigint, table_name string, snapshot_date date, rows bigint, first_id bigint, last_id bigint, "
          "fingerprint string, folder string, live boolean, stored boolean")


def declare_releases(spark: SparkSession, database: str, root: str) -> None:
    """Create the namespace, the tables of releases and the views of the live one if absent; safe to repeat."""
    db, home = _quote(database), _join(root, f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{home}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.releases ({SCHEMA}) USING parquet LOCATION '{home}/releases/empty'")
    for c in CONTRACTS:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{c.table}_releases ({c.ddl()}, release BIGINT) USING parquet "
                  f"PARTITIONED BY (release) LOCATION '{home}/{c.table}/releases'")
        spark.sql(f"CREATE VIEW IF NOT EXISTS {db}.{c.table} AS SELECT {', '.join(c.types)} FROM {db}.{c.table}_releases "
                  f"WHERE release = (SELECT max(release) FROM {db}.releases WHERE live)")
    for name, sql in VIEWS.items():
        spark.sql(f"CREATE VIEW IF NOT EXISTS {db}.{name} AS {sql.format(db=db)}")


def releases(spark: SparkSession, database: str) -> list[Row]:
    """One row for each release ever made and table."""
    return spark.table(f"{_quote(database)}.releases").orderBy("release", "table_name").collect()


def _record(spark: SparkSession, database: str, rows: list[Row]) -> None:
    """Replace the table of releases, which switches every view."""
    name, folder = f"{_quote(database)}.releases", new_folder(loads_folder(spark, database, "releases"), "state")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(folder)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {name}")


def _facts(staged: Staged) -> Row:
    """Size, ids and a fingerprint of staged rows that is the same for equal rows in any order, ids and times aside."""
    contract = staged.contract
    values = [c for c in contract.types if c not in (contract.key, "fecha_carga")]
    seen = [F.col(c) for c in values] + [F.col(c).isNull() for c in values]
    digest = [F.coalesce(F.sum(F.xxhash64(F.lit(i), *seen).cast("decimal(38,0)")), F.lit(0)) for i in (1, 2)]
    rows = staged.built.sparkSession.read.parquet(staged.folder)
    return rows.agg(F.count("*").alias("rows"), F.min(contract.key).alias("first_id"), F.max(contract.key)
                    .alias("last_id"), F.concat_ws(":", F.count("*"), *digest).alias("fingerprint")).first()


def next_ids(spark: SparkSession, database: str) -> dict[str, int]:
    """The first free id of every table; ids of releases that were taken back are not used again."""
    last = {c.table: 0 for c in CONTRACTS}
    for r in releases(spark, database):
        last[r.table_name] = max(last[r.table_name], r.last_id or 0)
    return {table: n + 1 for table, n in last.items()}


def make_release(spark: SparkSession, database: str, loads: list[Staged], day: dt.date, keep: int = 7) -> int | None:
    """Publish staged tables together; the new release's number, or None if the live one has the same rows.

    A table that breaks a rule stops the release.  Rows of all but the ``keep`` newest releases go.
    """
    for staged in loads:
        assert_clean(staged.report)
    made, facts = releases(spark, database), {s.contract.table: _facts(s) for s in loads}
    if {r.table_name: r.fingerprint for r in made if r.live} == {t: f.fingerprint for t, f in facts.items()}:
        return None
    number = max((r.release for r in made), default=0) + 1
    for staged in loads:
        table = f"{_quote(database)}.{staged.contract.table}_releases"
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (release = {number})")  # of a run that was stopped
        spark.sql(f"ALTER TABLE {table} ADD PARTITION (release = {number}) LOCATION '{staged.folder}'")
        spark.sql(f"REFRESH TABLE {table}")
    new = [Row(release=number, table_name=s.contract.table, snapshot_date=day, **facts[s.contract.table].asDict(),
               folder=s.folder, live=True, stored=True) for s in loads]
    _record(spark, database, [_with(r, live=False) for r in made] + new)
    forget_releases(spark, database, keep)
    return number


def _with(row: Row, **changes) -> Row:
    return Row(**(row.asDict() | changes))


def go_back(spark: SparkSession, database: str, release: int | None = None) -> int | None:
    """Make a stored release live again, by default the last one before the live one; None if there is none."""
    made = releases(spark, database)
    live = max((r.release for r in made if r.live), default=0)
    there = {r.release for r in made if r.stored and (r.release < live if release is None else r.release == release)}
    if not there:
        return None
    _record(spark, database, [_with(r, live=r.release == max(there)) for r in made])
    return max(there)


def forget_releases(spark: SparkSession, database: str, keep: int) -> None:
    """Give up the rows of all but the ``keep`` newest releases, never of the live one.

    They leave the tables at once.  Their files are deleted if this run wrote them; files of earlier runs are left to
    whoever looks after the storage.
    """
    made = releases(spark, database)
    newest = sorted({r.release for r in made}, reverse=True)[:keep]
    gone = [r for r in made if r.stored and not r.live and r.release not in newest]
    if gone:
        _record(spark, database, [_with(r, stored=r.stored and r not in gone) for r in made])
    for r in gone:
        table = f"{_quote(database)}.{r.table_name}_releases"
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (release = {r.release})")
        spark.sql(f"REFRESH TABLE {table}")
        if made_here(r.folder):
            drop_written(spark, r.folder)


def release_state(spark: SparkSession, database: str) -> DataFrame:
    """release, table_name, snapshot_date, rows, first_id, last_id, live and stored of every release."""
    return spark.table(f"{_quote(database)}.releases").drop("fingerprint", "folder")
