"""Cleaning conformed registry rows into venue-directory rows.

All rules are native column expressions evaluated in one projection, so the
cleaning runs inside whole-stage codegen with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from padron.functions.contacts import email_check, postal_code_check, prefix_merge, sentinel_to_null
from padron.functions.numbers import canonical_integer_text, integer_value

# Directory columns in table order, after the surrogate id.
DIRECTORY_COLUMNS = ("cod_localidad", "id_provincia", "id_departamento", "categoria", "provincia", "localidad",
                     "nombre", "domicilio", "codigo_postal", "numero_de_telefono", "mail", "web")


def merged_phone(area: str = "cod_area", phone: str = "telefono", strip_decimal_zero: bool = True) -> Column:
    """Canonical area code and telephone merged as 'area telephone' (or the telephone alone)."""
    return prefix_merge(canonical_integer_text(area, strip_decimal_zero),
                        canonical_integer_text(phone, strip_decimal_zero))


def contact_columns(cp: str = "cp", area: str = "cod_area", phone: str = "telefono", mail: str = "mail",
                    web: str = "web") -> dict[str, Column]:
    """The cleaned contact fields: postal code, merged telephone, e-mail, web."""
    return {
        "codigo_postal": postal_code_check(cp),
        "numero_de_telefono": merged_phone(area, phone),
        "mail": email_check(mail),
        "web": sentinel_to_null(web),
    }


def clean_contacts(df: DataFrame, keep: tuple | list = ()) -> DataFrame:
    """``keep`` columns plus the four cleaned contact fields; the area code is dropped."""
    cols = contact_columns()
    return df.select(*keep, *[c.alias(n) for n, c in cols.items()])


def clean_venues(df: DataFrame, keep: tuple | list = ()) -> DataFrame:
    """Conformed registry rows (13 text columns) to the 12 typed directory columns."""
    cols = contact_columns()
    return df.select(
        *keep,
        integer_value("cod_loc").alias("cod_localidad"),
        integer_value("idprovincia").alias("id_provincia"),
        integer_value("iddepartamento").alias("id_departamento"),
        "categoria", "provincia", "localidad", "nombre", "domicilio",
        *[c.alias(n) for n, c in cols.items()],
    )
