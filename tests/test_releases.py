"""Tables published together: releases with a way back, and one transaction in a relational database."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from padron.operators.contracts import CONTRACTS, INFO_CINES_PROVINCIA
from padron.operators.ids import with_ids_refused_last
from padron.session import made_here, new_folder
from padron.sources import releases as rl
from padron.sources.tables import stage

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def loads(spark, folder, starts, provinces):
    """Made-up rows of the three tables, as many as there are provinces."""
    staged = []
    for c in CONTRACTS:
        values = {"STRING": "provincia", "INT": "1", "BIGINT": "5", "TIMESTAMP_NTZ": "timestamp_ntz'2024-06-01'"}
        rows = spark.createDataFrame([(i + starts.get(c.table, 1), p) for i, p in enumerate(provinces)],
                                     "id long, provincia string")
        columns = [F.col("id").alias(n) if n == c.key else F.expr(values[t]).cast(t).alias(n) for n, t in c.types.items()]
        staged.append(stage(rows.select(*[x for x in columns]), c, new_folder(folder, c.table)))
    return staged


def shown(spark, db):
    return {tuple(sorted(r.provincia for r in spark.table(f"{db}.{c.table}").collect())) for c in CONTRACTS}


@pytest.fixture
def database(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    rl.declare_releases(spark, name, str(tmp_path))
    return name


def publish(spark, db, folder, provinces, keep=7):
    return rl.make_release(spark, db, loads(spark, folder, rl.next_ids(spark, db), provinces), dt.date(2024, 6, 1), keep)


def test_releases_switch_together_and_back(spark, database, tmp_path):
    folder = str(tmp_path / "loads")
    assert shown(spark, database) == {()}
    assert publish(spark, database, folder, ["Salta", "Chaco", "Chaco"]) == 1
    assert publish(spark, database, folder, ["Chaco", "Salta", "Chaco"]) is None  # the same rows in another order
    assert publish(spark, database, folder, ["Chaco", "Salta"]) == 2  # one copy less
    assert shown(spark, database) == {("Chaco", "Salta")}
    assert spark.table(f"{database}.cantidad_registros_fuente").count() == 2  # views over a view follow
    ids = sorted(r[0] for r in spark.table(f"{database}.centros_cultura").collect())
    assert ids == [4, 5]  # the load that made no release used up no ids
    assert rl.go_back(spark, database) == 1 and shown(spark, database) == {("Chaco", "Chaco", "Salta")}
    assert rl.go_back(spark, database) is None and shown(spark, database) == {("Chaco", "Chaco", "Salta")}
    assert rl.next_ids(spark, database)["centros_cultura"] == 6


def test_old_releases_go_but_never_the_live_one(spark, database, tmp_path):
    folder = str(tmp_path / "loads")
    for n in range(1, 5):
        publish(spark, database, folder, [f"P{n}"], keep=2)
    state = {(r.release, r.live, r.stored) for r in rl.release_state(spark, database).collect()}
    assert state == {(1, False, False), (2, False, False), (3, False, True), (4, True, True)}
    assert {r[0] for r in spark.table(f"{database}.cantidades_releases").select("release").distinct().collect()} == {3, 4}
    rl.go_back(spark, database)
    rl.forget_releases(spark, database, keep=1)
    assert shown(spark, database) == {("P3",)}
    assert all(made_here(r.folder) for r in rl.releases(spark, database))


def test_stop_before_the_switch_shows_the_old_release(spark, database, tmp_path, monkeypatch):
    folder = str(tmp_path / "loads")
    publish(spark, database, folder, ["Salta"])
    with monkeypatch.context() as m:
        m.setattr(rl, "_record", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish(spark, database, folder, ["Chaco"])
    assert shown(spark, database) == {("Salta",)}
    assert publish(spark, database, folder, ["Jujuy"]) == 2 and shown(spark, database) == {("Jujuy",)}


def test_refused_rows_are_numbered_after_all_others(spark):
    """Made-up provinces, one of them too long for its table; valid rows keep their order and leave no gap."""
    rows = spark.createDataFrame([("A" * 65,), ("Chaco",), ("Salta",), ("Jujuy" + " " * 70,)], "provincia string").selectExpr(
        "provincia", "1L AS cantidad_de_pantallas", "2L AS cantidad_de_butacas", "0L AS cantidad_de_espacios_incaa")
    numbered = with_ids_refused_last(rows, ["provincia"], "id_provincia", 5, INFO_CINES_PROVINCIA)
    assert [(r.id_provincia, r.provincia.strip()[:5], r.refused) for r in numbered.orderBy("id_provincia").collect()] == [
        (5, "Chaco", False), (6, "Jujuy", False), (7, "Salta", False), (8, "AAAAA", True)]
