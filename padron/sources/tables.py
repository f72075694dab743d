"""Catalog tables with a safe full refresh.

A refresh never empties a live table.  Every load takes the same path: the new
rows are written once to a fresh folder beside the table, checked there against
the table's contract, cut where only spaces make a text too long, and only then is
the table switched to them with ``ALTER TABLE ... SET LOCATION``.  Views
defined on the table read the new rows at once; a refused or failed load leaves
the old folder, and so the old rows, in place.  The identity high-water mark is
kept as a table property so that a reload continues the id sequence.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.contracts import (
    CONTRACTS,
    Contract,
    apply_defaults,
    assert_clean,
    conform_to_table,
    contract_report,
    fits_table,
)
from padron.session import new_folder, written

LAST_ID_PROPERTY = "padron.identity.last"

# Views over the counts table: the distinct (value, total) pairs of each count.
VIEWS = {
    "cantidad_registros_categoria": "SELECT DISTINCT categoria, cantidad_registros_categoria FROM {db}.cantidades",
    "cantidad_registros_fuente": "SELECT DISTINCT fuente, cantidad_registros_fuente FROM {db}.cantidades",
    "cantidad_registros_prov_categ":
        "SELECT DISTINCT provincia, categoria, cantidad_registros_prov_categ FROM {db}.cantidades",
}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def run_time() -> str:
    """One load time for a whole run, as timestamp text (no zone)."""
    return _dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")


def declare_tables(spark: SparkSession, database: str, root: str, contracts=CONTRACTS,
                   views: bool = True) -> None:
    """Create the namespace, the typed tables and the views if absent; safe to repeat."""
    db = _quote(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{_join(root, database + '.db')}'")
    for c in contracts:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{_quote(c.table)} ({c.ddl()}) USING parquet "
                  f"LOCATION '{_join(root, database + '.db', c.table, 'empty')}'")
    if views and any(c.table == "cantidades" for c in contracts):
        for name, sql in VIEWS.items():
            spark.sql(f"CREATE VIEW IF NOT EXISTS {db}.{_quote(name)} AS {sql.format(db=db)}")


def reset_tables(spark: SparkSession, database: str, root: str, contracts=CONTRACTS) -> None:
    """Drop the tables and their views and declare them anew, empty and with ids from 1; asked for by name only.

    Nothing else in the database or outside it is touched, and the files of earlier loads stay.
    """
    db = _quote(database)
    for name in VIEWS:
        spark.sql(f"DROP VIEW IF EXISTS {db}.{_quote(name)}")
    for c in contracts:
        spark.sql(f"DROP TABLE IF EXISTS {db}.{_quote(c.table)}")
    declare_tables(spark, database, root, contracts)


def table_location(spark: SparkSession, database: str, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(database)}.{_quote(table)}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def loads_folder(spark: SparkSession, database: str, table: str) -> str:
    """The folder of the database's own that holds a table's loads."""
    home = spark.sql(f"DESCRIBE DATABASE {_quote(database)}").where("info_name = 'Location'").first().info_value
    return _join(home, table)


def last_issued_id(spark: SparkSession, database: str, table: str) -> int:
    """The last surrogate id ever issued for the table (0 before its first load)."""
    props = {r.key: r.value for r in spark.sql(
        f"SHOW TBLPROPERTIES {_quote(database)}.{_quote(table)}").collect()}
    return int(props.get(LAST_ID_PROPERTY, "0"))


@dataclass(frozen=True)
class Staged:
    """Rows written apart from their table and what its checks say about them."""

    contract: Contract
    folder: str         # files that the table can be switched to
    built: DataFrame    # the rows as they were built, with every column of the frame
    report: list        # one row for each check, with its violations
    rows: int
    last_id: int | None

    @property
    def violations(self) -> int:
        return sum(r.violations for r in self.report)


def stage(frame: DataFrame, contract: Contract, folder: str) -> Staged:
    """Write the frame below ``folder`` and check it there, in one job.

    If any text has to be cut, or the frame's columns are not the table's, the table gets a copy of its own.
    """
    built = written(apply_defaults(frame, contract), f"{folder}/built")
    too_long = [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in contract.max_length.items() if c in built.columns]
    sizes = built.agg(F.count(F.lit(1)).alias("rows"), F.max(contract.key).alias("last_id"),
                      F.count_if(reduce(Column.__or__, too_long, F.lit(False))).alias("too_long"))
    report = contract_report(built, contract).crossJoin(sizes).collect()
    files = f"{folder}/built"
    if fits_table(built, contract) and not report[0].too_long:
        return Staged(contract, files, built, report, report[0].rows, report[0].last_id)
    conform_to_table(built, contract).write.parquet(f"{folder}/table")
    return Staged(contract, f"{folder}/table", built, report, report[0].rows, report[0].last_id)


def stage_beside(spark: SparkSession, database: str, contract: Contract, frame: DataFrame) -> Staged:
    """Stage the frame in a new folder beside the live table's."""
    return stage(frame, contract, new_folder(loads_folder(spark, database, contract.table), "load"))


def switch_table(spark: SparkSession, database: str, contract: Contract, staged_folder: str,
                 last_id: int | None = None) -> None:
    """Record the id high-water mark, then point the table at the staged folder.

    In this order a stop in between leaves a gap in the ids, never an id used twice.
    """
    name = f"{_quote(database)}.{_quote(contract.table)}"
    if last_id is not None:
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{LAST_ID_PROPERTY}' = '{int(last_id)}')")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{staged_folder}'")
    spark.sql(f"REFRESH TABLE {name}")


def switch_to(spark: SparkSession, database: str, staged: Staged) -> DataFrame:
    """Make staged rows the table's if they break no rule, else raise ``ContractViolation``; the table as read back."""
    assert_clean(staged.report)
    switch_table(spark, database, staged.contract, staged.folder, staged.last_id)
    return spark.table(f"{_quote(database)}.{_quote(staged.contract.table)}")


def refresh_table(spark: SparkSession, database: str, contract: Contract, frame: DataFrame) -> DataFrame:
    """Replace every row of the table with ``frame`` (columns matched by name).

    On any violation ``ContractViolation`` is raised and the table keeps its rows.  Returns the table as read back.
    """
    return switch_to(spark, database, stage_beside(spark, database, contract, frame))


def replace_plain_table(spark: SparkSession, database: str, table: str, frame: DataFrame) -> DataFrame:
    """Replace every row of a table without a contract, which takes the frame's columns; declared if absent."""
    name, folder = f"{_quote(database)}.{_quote(table)}", new_folder(loads_folder(spark, database, table), "load")
    columns = ", ".join(f"{_quote(c)} {t}" for c, t in frame.dtypes)
    frame.write.parquet(folder)
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == frame.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{folder}'")
    return spark.table(name)
