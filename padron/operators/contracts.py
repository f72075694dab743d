"""Table contracts checked before a load.

A contract declares what the target table accepts: required columns, maximum text
lengths (trailing spaces may be cut), integer columns fed from text, a key and
defaults for omitted columns.  All checks of a table run as one aggregation over
the staged frame (``count_if`` per rule), so checking costs one scan and one
small shuffle whatever the table size.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Contract:
    """Declared constraints of one target table."""

    table: str
    key: str
    not_null: tuple = ()
    max_length: dict = field(default_factory=dict)
    integer: tuple = ()          # columns whose source text must become an integer
    defaults: dict = field(default_factory=dict)
    types: dict = field(default_factory=dict)

    def ddl(self) -> str:
        """Column list for CREATE TABLE."""
        return ", ".join(f"{c} {t}" for c, t in self.types.items())


CENTROS_CULTURA = Contract(
    table="centros_cultura", key="id_centro_cultural",
    not_null=("cod_localidad", "id_provincia", "id_departamento", "categoria", "provincia"),
    max_length={"categoria": 200, "provincia": 200, "localidad": 200, "nombre": 200, "codigo_postal": 8,
                "numero_de_telefono": 20, "mail": 320},
    integer=("cod_localidad", "id_provincia", "id_departamento"),
    types={"id_centro_cultural": "BIGINT", "cod_localidad": "INT", "id_provincia": "INT", "id_departamento": "INT",
           "categoria": "STRING", "provincia": "STRING", "localidad": "STRING", "nombre": "STRING",
           "domicilio": "STRING", "codigo_postal": "STRING", "numero_de_telefono": "STRING", "mail": "STRING",
           "web": "STRING", "fecha_carga": "TIMESTAMP_NTZ"},
)

CANTIDADES = Contract(
    table="cantidades", key="id_cantidad",
    not_null=("id_cantidad", "categoria", "cantidad_registros_categoria", "provincia",
              "cantidad_registros_prov_categ", "fuente", "cantidad_registros_fuente"),
    max_length={"categoria": 64, "provincia": 64, "fuente": 100},
    types={"id_cantidad": "BIGINT", "categoria": "STRING", "cantidad_registros_categoria": "BIGINT",
           "provincia": "STRING", "cantidad_registros_prov_categ": "BIGINT", "fuente": "STRING",
           "cantidad_registros_fuente": "BIGINT", "fecha_carga": "TIMESTAMP_NTZ"},
)

INFO_CINES_PROVINCIA = Contract(
    table="info_cines_provincia", key="id_provincia",
    not_null=("id_provincia", "provincia", "cantidad_de_pantallas", "cantidad_de_butacas",
              "cantidad_de_espacios_incaa"),
    max_length={"provincia": 64},
    integer=("cantidad_de_pantallas", "cantidad_de_butacas"),
    defaults={"cantidad_de_pantallas": 0, "cantidad_de_butacas": 0, "cantidad_de_espacios_incaa": 0},
    types={"id_provincia": "BIGINT", "provincia": "STRING", "cantidad_de_pantallas": "BIGINT",
           "cantidad_de_butacas": "BIGINT", "cantidad_de_espacios_incaa": "BIGINT",
           "fecha_carga": "TIMESTAMP_NTZ"},
)

CONTRACTS = (CENTROS_CULTURA, CANTIDADES, INFO_CINES_PROVINCIA)


def trimmed_length(c: Column | str) -> Column:
    """Length in characters once trailing spaces are dropped."""
    return F.length(F.rtrim(F.col(c) if isinstance(c, str) else c))


def check_columns(contract: Contract, frame_columns: list[str]) -> list[tuple[str, str, Column]]:
    """(rule, column, failing-row predicate) for every row-level check of the contract.

    Integer checks read a ``_bad_<column>`` column that the builder of the frame
    sets: a boolean per row, or a count of failed source values when one row sums
    several source lines.  Frames without it have nothing to report for that rule.
    """
    checks = []
    for c in contract.not_null:
        checks.append(("not_null", c, F.col(c).isNull()))
    for c, n in contract.max_length.items():
        checks.append(("max_length", c, F.coalesce(trimmed_length(c) > n, F.lit(False))))
    for c in contract.integer:
        flag = f"_bad_{c}"
        checks.append(("integer", c, F.col(flag).cast("bigint") > 0 if flag in frame_columns else F.lit(False)))
    return checks


def contract_report(frame: DataFrame, contract: Contract) -> DataFrame:
    """One row per check of the contract, zeros included: table_name, rule, column_name, violations."""
    checks = check_columns(contract, frame.columns)
    aggs = []
    for i, (rule, col, pred) in enumerate(checks):
        flag = f"_bad_{col}"
        if rule == "integer" and flag in frame.columns:
            aggs.append(F.coalesce(F.sum(F.col(flag).cast("bigint")), F.lit(0)).alias(f"c{i}"))
        else:
            aggs.append(F.count_if(pred).alias(f"c{i}"))
    key = F.col(contract.key)
    # Primary key: NULL keys plus rows beyond the first for each repeated key.
    dup = (frame.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
           .agg(F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))
                                 .otherwise(F.greatest(F.col("_n") - 1, F.lit(0)))), F.lit(0)).alias("pk")))
    counts = frame.agg(*aggs).crossJoin(dup) if aggs else dup
    entries = []
    for i, (rule, col, _) in enumerate(checks):
        value = F.col(f"c{i}")
        entries.append(F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                                value.cast("bigint").alias("violations")))
    entries.append(F.struct(F.lit("primary_key").alias("rule"), F.lit(contract.key).alias("column_name"),
                            F.col("pk").cast("bigint").alias("violations")))
    return (counts.select(F.explode(F.array(*entries)).alias("e"))
            .select(F.lit(contract.table).alias("table_name"), "e.rule", "e.column_name", "e.violations"))


def with_reasons(frame: DataFrame, contract: Contract) -> DataFrame:
    """All rows with ``reasons``: the sorted distinct 'rule:column' of the column checks each one breaks."""
    checks = check_columns(contract, frame.columns)
    reasons = F.array_compact(F.array(*[F.when(pred, F.lit(f"{rule}:{col}")) for rule, col, pred in checks]))
    return frame.withColumn("reasons", F.array_sort(F.array_distinct(reasons)))


def row_violations(frame: DataFrame, contract: Contract) -> DataFrame:
    """Whole rows breaking at least one column check, with their reasons."""
    return with_reasons(frame, contract).where(F.size("reasons") > 0)


def valid_rows(frame: DataFrame, contract: Contract) -> DataFrame:
    """The rows that break no column check."""
    return with_reasons(frame, contract).where(F.size("reasons") == 0).drop("reasons")


def with_refusals(frame: DataFrame, contract: Contract) -> DataFrame:
    """All rows with ``refused``: whether one breaks a column check.  A key that the frame lacks is yet to be given."""
    broken = [pred for _, col, pred in check_columns(contract, frame.columns) if col != contract.key or col in frame.columns]
    return frame.withColumn("refused", reduce(Column.__or__, broken, F.lit(False)))


def apply_defaults(frame: DataFrame, contract: Contract) -> DataFrame:
    """Fill columns the frame omits with their declared default (explicit NULLs stay)."""
    for c, v in contract.defaults.items():
        if c not in frame.columns:
            frame = frame.withColumn(c, F.lit(v).cast(contract.types.get(c, "bigint")))
    return frame


def _without_spare_spaces(c: Column, n: int) -> Column:
    return F.when(trimmed_length(c) <= n, F.substring(c, 1, n)).otherwise(c)


def cut_to_limits(frame: DataFrame, contract: Contract) -> DataFrame:
    """All columns of the frame; text that only spaces make too long is cut."""
    return frame.withColumns({c: _without_spare_spaces(F.col(c), n) for c, n in contract.max_length.items()
                              if c in frame.columns})


def conform_to_table(frame: DataFrame, contract: Contract) -> DataFrame:
    """Table columns in declared order and types, matched by name; text that only spaces make too long is cut."""
    frame = apply_defaults(frame, contract)
    cols = []
    for c, t in contract.types.items():
        col = F.col(c) if c in frame.columns else F.lit(None)
        if c in contract.max_length:
            col = _without_spare_spaces(col, contract.max_length[c])
        cols.append(col.cast(t).alias(c))
    return frame.select(*cols)


def fits_table(frame: DataFrame, contract: Contract) -> bool:
    """Whether the frame has every column of the table in its type, so that its files can serve as the table's."""
    return dict(frame.dtypes).items() >= {c: t.lower() for c, t in contract.types.items()}.items()


class ContractViolation(RuntimeError):
    """Raised when a frame breaks its table contract; the table is left untouched."""


def assert_clean(report: DataFrame | list) -> None:
    """Raise ``ContractViolation`` listing the failing checks, if any."""
    bad = [r for r in (report if isinstance(report, list) else report.collect()) if r.violations > 0]
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}={r.violations}" for r in bad)
        raise ContractViolation(f"load refused: {detail}")
