"""Refresh semantics: checks before switching, views survive, old rows stay, ids continue."""

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from padron.operators.contracts import CENTROS_CULTURA, ContractViolation, row_violations
from padron.plans import publish as pb
from padron.plans.directory import TABLE_COLUMNS, build_venue_directory
from padron.sources.tables import declare_tables, last_issued_id, refresh_table


def _db(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    declare_tables(spark, name, tempfile.mkdtemp(prefix="catalog-"))
    return name


def _clean_directory(spark, folder, start=1):
    frame = build_venue_directory(spark, folder, "2024-06-09 08:00:00", start=start)
    bad = row_violations(frame, CENTROS_CULTURA).select("id_centro_cultural")
    return frame.join(bad, "id_centro_cultural", "left_anti")


def test_refresh_switches_and_views_survive(spark, small_dir):
    db = _db(spark)
    counts = pb.build_registry_counts(spark, small_dir, "2024-06-09 08:00:00")
    table = refresh_table(spark, db, pb.CANTIDADES, counts)
    assert table.count() == counts.count()
    view = spark.table(f"{db}.cantidad_registros_fuente")
    assert view.count() == counts.select("fuente").distinct().count()
    again = refresh_table(spark, db, pb.CANTIDADES, counts.where(F.col("fuente") == F.lit("nothing")))
    assert again.count() == 0
    assert spark.table(f"{db}.cantidad_registros_fuente").count() == 0  # views read the new rows


def test_refused_load_keeps_old_rows(spark, small_dir):
    db = _db(spark)
    good = _clean_directory(spark, small_dir)
    refresh_table(spark, db, CENTROS_CULTURA, good)
    before = sorted(r.id_centro_cultural for r in spark.table(f"{db}.centros_cultura").collect())
    dirty = build_venue_directory(spark, small_dir, "2024-06-09 09:00:00")
    with pytest.raises(ContractViolation):
        refresh_table(spark, db, CENTROS_CULTURA, dirty)
    after = sorted(r.id_centro_cultural for r in spark.table(f"{db}.centros_cultura").collect())
    assert before == after and len(before) > 0


def test_refresh_matches_columns_by_name(spark, small_dir):
    db = _db(spark)
    good = _clean_directory(spark, small_dir)
    shuffled = good.select(*reversed(good.columns))
    table = refresh_table(spark, db, CENTROS_CULTURA, shuffled)
    assert table.columns == list(TABLE_COLUMNS)
    assert table.count() == good.count()


def test_reload_continues_ids(spark, small_dir):
    db = _db(spark)
    first = _clean_directory(spark, small_dir)
    n = first.count()
    refresh_table(spark, db, CENTROS_CULTURA, first)
    start = last_issued_id(spark, db, "centros_cultura") + 1
    second = build_venue_directory(spark, small_dir, "2024-06-10 08:00:00", start=start)
    bad = row_violations(second, CENTROS_CULTURA).select("id_centro_cultural")
    second = second.join(bad, "id_centro_cultural", "left_anti")
    table = refresh_table(spark, db, CENTROS_CULTURA, second)
    ids = sorted(r.id_centro_cultural for r in table.collect())
    assert len(ids) == n and min(ids) > max(r.id_centro_cultural for r in first.collect())
    assert table.where("fecha_carga = TIMESTAMP_NTZ '2024-06-10 08:00:00'").count() == n


def test_full_refresh_reports_each_table(spark, small_dir):
    report = {r.table_name: r for r in pb.full_refresh(spark, small_dir).collect()}
    assert set(report) == {"centros_cultura", "cantidades", "info_cines_provincia"}
    for r in report.values():
        assert r.loaded == (r.violations == 0)
        assert r.rows_staged > 0


def test_csv_table_refresh_keeps_raw_values(spark, small_dir):
    staged = pb.csv_table_refresh(spark, small_dir)
    from padron.registries import CINEMAS
    from padron.sources.lines import registry_lines
    want = registry_lines(spark, small_dir, CINEMAS, "current").drop("fetch_id", "snapshot_date")
    assert sorted(map(tuple, staged.select(*want.columns).collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)


def test_refused_directory_is_loaded_without_its_violations(spark, small_dir):
    good = _clean_directory(spark, small_dir).orderBy("id_centro_cultural").drop("fecha_carga")
    columns = [c for c in TABLE_COLUMNS if c not in ("id_centro_cultural", "fecha_carga")]
    want = [tuple(r) for r in good.select(*columns).collect()]
    for job, first in ((pb.table_refresh, 1), (pb.reload_continues_ids, len(want) + 1), (pb.jdbc_refresh, 1)):
        rows = job(spark, small_dir).orderBy("id_centro_cultural").collect()
        assert [r.id_centro_cultural for r in rows] == list(range(first, first + len(want)))
        got = [tuple(r[c] for c in columns) for r in rows]
        assert [[v and v.rstrip() if isinstance(v, str) else v for v in r] for r in got] == \
            [[v and v.rstrip() if isinstance(v, str) else v for v in r] for r in want]


def test_every_load_cuts_spaces_beyond_a_limit(spark, tmp_path):
    # Made-up venues; the second name is too long only by its trailing spaces.
    from padron.registries import REGISTRIES
    folder = str(tmp_path)
    for number, registry in enumerate(REGISTRIES, 1):
        values = {c: "1" for c in registry.columns}
        rows = [{**values, "nombre": n, "provincia": "Salta" + " " * 60} for n in ("corto  ", "n" * 199 + "   ")]
        (spark.createDataFrame([(i, number, *r.values()) for i, r in enumerate(rows)], registry.schema)
         .write.parquet(f"{folder}/{registry.table}.parquet"))
    spark.sql(f"""SELECT id AS fetch_id, CASE id WHEN 1 THEN '{REGISTRIES[0].dataset}' WHEN 2 THEN
              '{REGISTRIES[1].dataset}' ELSE '{REGISTRIES[2].dataset}' END AS dataset, 'x' AS source_url,
              TIMESTAMP_NTZ '2024-06-01 08:00:00' AS fetched_at, 200 AS http_status,
              TIMESTAMP_NTZ '2024-06-01 08:00:00' AS landed_at FROM range(1, 4)""").write.parquet(
                  f"{folder}/feed_fetches.parquet")
    db = _db(spark)
    assert all(r.loaded for r in pb.full_refresh(spark, folder, db, str(tmp_path / "root")).collect())
    names = {r[0] for r in spark.table(f"{db}.centros_cultura").select("nombre").collect()}
    assert names == {"corto  ", "n" * 199 + " "}
    assert {len(r[0]) for r in spark.table(f"{db}.info_cines_provincia").select("provincia").collect()} == {64}
    other = _db(spark)
    built = {r.nombre for r in pb.venue_directory(spark, folder, other).collect()}
    assert built == {"corto  ", "n" * 199 + "   "}  # as built; the table has the cut text
    assert {r[0] for r in spark.table(f"{other}.centros_cultura").select("nombre").collect()} == names


def test_plain_table_keeps_its_rows_when_a_load_fails(spark):
    from padron.sources.tables import replace_plain_table
    db = _db(spark)
    replace_plain_table(spark, db, "raw", spark.range(3))
    with pytest.raises(Exception):
        replace_plain_table(spark, db, "raw", spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id")))
    assert spark.table(f"{db}.raw").count() == 3
    assert replace_plain_table(spark, db, "raw", spark.range(4)).count() == 4
