"""Column rules against hand-worked vectors, including odd inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from padron.functions import (
    canonical_integer_text,
    dataset_slug,
    email_check,
    fold_header,
    fold_headers,
    integer_value,
    null_if_missing,
    postal_code_check,
    prefix_merge,
    presence_flag,
    sentinel_to_null,
    snapshot_label,
)


def _eval(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_canonical_integer_text(spark):
    cases = [("1000", "1000"), ("400 0001", "4000001"), ("0221", "221"), ("+54 11", "5411"), ("-12", "-12"),
             ("-0", "0"), ("1_000", "1000"), ("\t42", "42"), ("12345678901234567890", "12345678901234567890"),
             ("411-50020", None), ("4123.0", None), ("1__0", None), ("s/d", None), (" ", None), (None, None),
             ("(011) 4000", None), ("4000/4001", None), ("4093997 int. 155", None), ("+54 9 2000 4101550",
                                                                                   "5492000410155" + "0")]
    got = _eval(spark, [c[0] for c in cases], canonical_integer_text)
    assert got == [c[1] for c in cases]
    again = _eval(spark, [g for g in got], canonical_integer_text)
    assert again == got  # idempotent


def test_canonical_integer_text_strips_float_ending(spark):
    got = _eval(spark, ["4123.0", "4 123.0", "4123.5", "0221.0"], lambda c: canonical_integer_text(c, True))
    assert got == ["4123", "4123", None, "221"]


def test_integer_value(spark):
    cases = [("6441030", 6441030), ("6441030.0", 6441030), (" 22473020", 22473020), ("007", 7), ("+12", 12),
             ("-3", -3), ("s/d", None), ("1.200", None), ("uno", None), ("6-441", None), ("99999999999", None),
             ("2147483647", 2147483647), ("2147483648", None), ("3.5", None), (None, None)]
    assert _eval(spark, [c[0] for c in cases], integer_value) == [c[1] for c in cases]


def test_prefix_merge(spark):
    df = spark.createDataFrame([("11", "4000"), (None, "4000"), ("11", None), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(prefix_merge("a", "b")).collect()] == ["11 4000", "4000", None, None]


def test_email_postal_web_flag(spark):
    assert _eval(spark, ["a@example.org", "@", " a@b@c", "s/d", None], email_check) == \
        ["a@example.org", "@", " a@b@c", None, None]
    cps = [("1900", "1900"), ("0123", "0123"), ("-123", "-123"), (" 123", " 123"), ("1 23", None), ("19A0", None),
           ("B1900ABC", "B1900ABC"), ("12345678", "12345678"), ("ABCDEFGH", None), ("B1900", None),
           ("1900.0", None), (None, None)]
    assert _eval(spark, [c[0] for c in cps], postal_code_check) == [c[1] for c in cps]
    assert _eval(spark, ["s/d", "S/D", "s/d ", None], sentinel_to_null) == [None, "S/D", "s/d ", None]
    assert _eval(spark, ["SI", "no", "0", " ", None], presence_flag) == [1, 1, 1, 1, 0]


def test_missing_tokens(spark):
    vals = ["", "NA", "N/A", "#N/A", "#NA", "NULL", "null", "NaN", "nan", "-nan", "-NaN", "<NA>", "n/a", "1.#IND",
            "1.#QNAN", "na", " NA", "None", "s/d", "0"]
    got = _eval(spark, vals, null_if_missing)
    assert got[:15] == [None] * 15
    assert got[15:] == ["na", " NA", "None", "s/d", "0"]


def test_names(spark):
    assert fold_header("Categoría") == "categoria"
    assert fold_header("espacio_INCAA") == "espacio_incaa"
    assert fold_header("Año Inicio") == "ano inicio"
    assert fold_header(fold_header("Teléfono")) == "telefono"
    with pytest.raises(ValueError):
        fold_headers(["Teléfono", "telefono"])
    assert _eval(spark, ["Salas de Cine", "Año  Uno", "Museos Públicos"], dataset_slug) == \
        ["salas_de_cine", "año__uno", "museos_públicos"]
    df = spark.createDataFrame([("museos", dt.date(2022, 9, 5)), ("museos", dt.date(2024, 5, 31))], "s string, d date")
    assert [r[0] for r in df.select(snapshot_label("s", "d")).collect()] == [
        "museos/2022-septiembre/museos-05-09-2022.csv", "museos/2024-mayo/museos-31-05-2024.csv"]
