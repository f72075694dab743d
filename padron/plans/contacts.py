"""What can still be done with the current venues: mail them, and mend those that can't be loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.contracts import CENTROS_CULTURA, trimmed_length
from padron.plans.directory import build_venue_directory
from padron.session import run_folder, written
from padron.sources.tables import run_time

#: Column with gaps -> columns that say which venues belong to the same place.
PLACES = {"categoria": ("dataset",), "cod_localidad": ("id_departamento", "localidad"),
          "id_departamento": ("cod_localidad",), "id_provincia": ("cod_localidad",), "provincia": ("cod_localidad",)}


def mailing_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per e-mail address of the current venues, in lower case, with the ids of all venues naming it.

    A field may hold several addresses between white space, commas and semicolons.  What hasn't exactly one ``@`` with
    something on both sides is no address.
    """
    venues = build_venue_directory(spark, tables_dir, run_time()).select("id_centro_cultural", "mail")
    parts = venues.select("id_centro_cultural", F.explode(F.split("mail", r"(?U)[\s,;]+")).alias("part"))
    return (parts.where(F.col("part").rlike("^[^@]+@[^@]+$")).groupBy(F.lower("part").alias("address"))
            .agg(F.array_sort(F.collect_set("id_centro_cultural")).alias("centros")))


def _most_frequent(venues: DataFrame, column: str, place: tuple) -> DataFrame:
    """Each place's most frequent value of a column; of equally frequent ones the smallest."""
    known = venues.dropna(subset=[column, *place]).groupBy(*place, column).agg(F.count("*").alias("n"))
    return known.groupBy(*place).agg(F.min(F.struct(-F.col("n"), column))[column].alias(f"usual_{column}"))


def repaired_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current venues without a place code, province or category, with the gaps filled from venues of the same place.

    ``filled`` names the columns that were filled; ``loadable`` says whether the venue can be loaded now.  Values are
    those before any gap was filled, so the order of columns doesn't matter.
    """
    venues = written(build_venue_directory(spark, tables_dir, run_time()), f"{run_folder(spark, 'places')}/venues")
    gap: Column = F.greatest(*[F.col(c).isNull() for c in PLACES])
    rows = venues.where(gap)
    for column, place in PLACES.items():
        rows = rows.join(_most_frequent(venues, column, place), list(place), "left")
    after = {c: F.coalesce(c, f"usual_{c}") for c in PLACES}
    filled = F.array_compact(F.array(*[F.when(F.col(c).isNull() & F.col(f"usual_{c}").isNotNull(), F.lit(c))
                                       for c in sorted(PLACES)]))
    fits = [F.coalesce(trimmed_length(after.get(c, F.col(c))) <= n, F.lit(True))
            for c, n in CENTROS_CULTURA.max_length.items()]
    whole = F.least(*[v.isNotNull() for v in after.values()], *fits)
    return rows.select("id_centro_cultural", *[after[c].alias(c) for c in (
        "cod_localidad", "id_provincia", "id_departamento", "categoria", "provincia")], filled.alias("filled"),
                       whole.alias("loadable"))
