"""The three built tables and their checks against SQL statements of what they return."""

from padron.plans import checks as ck
from padron.plans import sqlparts as q
from padron.plans.counts import build_registry_counts
from padron.plans.directory import build_venue_directory, table_view
from tests.conftest import assert_same_rows, sql_rows

LOAD_TIME = "2024-06-09 08:00:00"


def test_venue_directory(spark, dataset_dir):
    got = table_view(build_venue_directory(spark, dataset_dir, LOAD_TIME))
    sql = (f"SELECT row_number() OVER (ORDER BY registry_order, line_id) AS id_centro_cultural, cod_localidad, "
           f"id_provincia, id_departamento, categoria, provincia, localidad, nombre, domicilio, codigo_postal, "
           f"numero_de_telefono, mail, web, TIMESTAMP '{LOAD_TIME}' AS fecha_carga FROM ({q.cleaned()})")
    assert_same_rows(got, sql_rows(dataset_dir, sql))


def test_load_contract_report(spark, dataset_dir):
    got = ck.load_contract_report(spark, dataset_dir, LOAD_TIME)
    assert_same_rows(got, sql_rows(dataset_dir, ck.LOAD_CONTRACT_REPORT_SQL))


def test_row_level_checks(spark, dataset_dir):
    assert_same_rows(ck.not_null_violations(spark, dataset_dir), sql_rows(dataset_dir, ck.NOT_NULL_VIOLATIONS_SQL))
    assert_same_rows(ck.over_length_values(spark, dataset_dir), sql_rows(dataset_dir, ck.OVER_LENGTH_VALUES_SQL))
    assert_same_rows(ck.quarantine_invalid_venues(spark, dataset_dir),
                     sql_rows(dataset_dir, ck.QUARANTINE_INVALID_VENUES_SQL))
