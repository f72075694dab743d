"""The three venue registries and the tables built from them.

Each registry is landed as one table of text lines (``<name>_lines``), one row
per CSV line, linked to its download in ``feed_fetches``.  Header spellings
differ by registry; the specs below say which ones each registry uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Registry:
    """One registry: its line table, short label, download name and headers."""

    table: str          # landed line table
    label: str          # short label used in outputs ('museos', 'cines', 'bibliotecas')
    dataset: str        # registry name as written in the download log
    order: int          # position in the directory (libraries, cinemas, museums)
    columns: tuple      # registry columns in file order (after line_id, fetch_id)

    @property
    def schema(self) -> T.StructType:
        """Declared all-text schema; never inferred."""
        fields = [T.StructField("line_id", T.LongType(), False), T.StructField("fetch_id", T.LongType(), False)]
        fields += [T.StructField(c, T.StringType(), True) for c in self.columns]
        return T.StructType(fields)


_COMMON_HEAD = ("cod_loc", "idprovincia", "iddepartamento", "categoria", "provincia", "localidad", "nombre")

MUSEUMS = Registry(
    table="museum_lines", label="museos", dataset="Museos Públicos", order=3,
    columns=_COMMON_HEAD + ("direccion", "cp", "cod_area", "telefono", "mail", "web", "fuente", "piso", "observaciones"),
)
CINEMAS = Registry(
    table="cinema_lines", label="cines", dataset="Salas de Cine", order=2,
    columns=_COMMON_HEAD + ("direccion", "cp", "cod_area", "telefono", "mail", "web", "fuente",
                            "pantallas", "butacas", "espacio_incaa", "tipo_gestion"),
)
LIBRARIES = Registry(
    table="library_lines", label="bibliotecas", dataset="Bibliotecas Comunitarias", order=1,
    columns=_COMMON_HEAD + ("domicilio", "cp", "cod_tel", "telefono", "mail", "fuente", "observaciones"),
)

# Directory order: libraries, cinemas, museums.
REGISTRIES = (LIBRARIES, CINEMAS, MUSEUMS)
BY_LABEL = {r.label: r for r in REGISTRIES}

# The 13 conformed registry columns, in the order every registry is given.
CONFORMED_COLUMNS = ("cod_loc", "idprovincia", "iddepartamento", "categoria", "provincia", "localidad",
                     "nombre", "domicilio", "cp", "cod_area", "telefono", "mail", "web")

# Header renames applied after folding, only where the old name is present.
HEADER_RENAMES = (("direccion", "domicilio"), ("cod_tel", "cod_area"))

FETCH_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType(), False),
    T.StructField("dataset", T.StringType(), False),
    T.StructField("source_url", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("landed_at", T.TimestampNTZType(), True),
])
