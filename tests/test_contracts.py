"""Each table rule catches its bad row; defaults fill only omitted columns."""

from pyspark.sql import functions as F

from padron.operators.contracts import (
    INFO_CINES_PROVINCIA,
    Contract,
    apply_defaults,
    conform_to_table,
    contract_report,
    row_violations,
)

RULES = Contract(
    table="t", key="id", not_null=("id", "name"), max_length={"name": 5, "code": 3}, integer=("n",),
    defaults={"n": 0}, types={"id": "BIGINT", "name": "STRING", "code": "STRING", "n": "BIGINT"},
)


def _report(df):
    return {(r.rule, r.column_name): r.violations for r in contract_report(df, RULES).collect()}


def test_rules_catch_bad_rows(spark):
    rows = [(1, "ok", "abc", False), (2, None, "ab", False), (3, "toolong", "abc   ", False),
            (3, "x", "abcd", True), (None, "y", None, False)]
    df = spark.createDataFrame(rows, "id long, name string, code string, _bad_n boolean")
    rep = _report(df)
    assert rep[("not_null", "id")] == 1
    assert rep[("not_null", "name")] == 1
    assert rep[("max_length", "name")] == 1        # 'toolong'
    assert rep[("max_length", "code")] == 1        # 'abcd'; 'abc   ' is only long by trailing spaces
    assert rep[("integer", "n")] == 1
    assert rep[("primary_key", "id")] == 2         # one repeat of 3, one NULL id
    bad = {r.id: r.reasons for r in row_violations(df, RULES).collect()}
    assert bad[2] == ["not_null:name"]
    assert bad[3] in (["max_length:name"], ["integer:n", "max_length:code"])
    assert 1 not in bad


def test_clean_frame_reports_zeros(spark):
    df = spark.createDataFrame([(1, "a", "b"), (2, "c", None)], "id long, name string, code string")
    assert set(_report(df).values()) == {0}
    assert len(_report(df)) == 2 + 2 + 1 + 1       # every check listed, zeros included


def test_trailing_spaces_are_cut_on_conform(spark):
    df = spark.createDataFrame([(1, "abc", "xy   ")], "id long, name string, code string")
    row = conform_to_table(df, RULES).first()
    assert row.code == "xy "                         # over the limit only by spaces: cut
    df2 = spark.createDataFrame([(1, "abc", "xy ")], "id long, name string, code string")
    assert conform_to_table(df2, RULES).first().code == "xy "   # within the limit: kept


def test_defaults_fill_only_omitted_columns(spark):
    omitted = spark.createDataFrame([(1, "a")], "id long, name string")
    assert apply_defaults(omitted, RULES).first().n == 0
    explicit = spark.createDataFrame([(1, "a", None)], "id long, name string, n long")
    assert apply_defaults(explicit, RULES).first().n is None
    cap = spark.createDataFrame([(1, "Salta")], "id_provincia long, provincia string")
    row = conform_to_table(cap, INFO_CINES_PROVINCIA).first()
    assert (row.cantidad_de_pantallas, row.cantidad_de_butacas, row.cantidad_de_espacios_incaa) == (0, 0, 0)


def test_integer_counts_from_summed_lines(spark):
    df = spark.createDataFrame([(1, "a", 2), (2, "b", 0)], "id long, name string, _bad_n long") \
        .withColumn("code", F.lit(None).cast("string"))
    assert _report(df)[("integer", "n")] == 2
