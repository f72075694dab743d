"""SQL text shared by the statements that say, in plain SQL over the landed
tables (registered as views under their own names), what each job returns.

The statements use only portable constructs (window functions, regular
expressions, ``TRY_CAST``) so that an independent SQL engine can run them and the
Spark jobs can be compared against them in tests.
"""

from __future__ import annotations

from padron.functions.missing import MISSING_TOKENS
from padron.registries import REGISTRIES, Registry

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def missing(c: str) -> str:
    """Missing-value tokens to NULL."""
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def canonical(c: str, strip_decimal_zero: bool = False) -> str:
    """Canonical integer text of a telephone part (spaces removed), else NULL."""
    text = f"replace({c}, ' ', '')"
    if strip_decimal_zero:
        text = f"regexp_replace({text}, '\\.0$', '')"
    body = f"regexp_replace({text}, '[\\s_]', '', 'g')"
    digits = f"regexp_replace({body}, '^[+-]?0*', '')"
    return (f"CASE WHEN regexp_full_match({text}, '\\s*[+-]?[0-9]+(_[0-9]+)*\\s*') THEN "
            f"CASE WHEN {digits} = '' THEN '0' WHEN starts_with({body}, '-') THEN '-' || {digits} "
            f"ELSE {digits} END END")


def merged_phone(area: str, phone: str, strip_decimal_zero: bool = True) -> str:
    a, p = canonical(area, strip_decimal_zero), canonical(phone, strip_decimal_zero)
    return f"coalesce(({a}) || ' ' || ({p}), {p})"


def integer_value(c: str, dtype: str = "INTEGER") -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0)?') THEN "
            f"TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS {dtype}) END")


def integer_fails(c: str) -> str:
    return f"({c} IS NOT NULL AND {integer_value(c)} IS NULL)"


def postal_code(c: str) -> str:
    pat = "'\\s*[+-]?[0-9]+(_[0-9]+)*\\s*'"
    return (f"CASE WHEN length({c}) = 4 AND regexp_full_match({c}, {pat}) THEN {c} "
            f"WHEN length({c}) = 8 AND regexp_full_match(substring({c}, 2, 4), {pat}) THEN {c} END")


def email(c: str) -> str:
    return f"CASE WHEN contains({c}, '@') THEN {c} END"


def web(c: str) -> str:
    return f"nullif({c}, 's/d')"


def kept_fetches(daily: bool = False) -> str:
    """Last good download per dataset (and per day)."""
    part = "dataset, CAST(fetched_at AS DATE)" if daily else "dataset"
    return (f"SELECT dataset, fetch_id, CAST(fetched_at AS DATE) AS snapshot_date FROM (SELECT *, row_number() "
            f"OVER (PARTITION BY {part} ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM feed_fetches "
            f"WHERE http_status = 200) WHERE rn = 1")


def lines(reg: Registry, scope: str = "all") -> str:
    """One row per line_id of a registry after the missing rule (scope: all, current, daily)."""
    cols = ", ".join(f"{missing(c)} AS {c}" for c in reg.columns)
    base = f"SELECT DISTINCT line_id, fetch_id, {cols} FROM {reg.table}"
    if scope == "all":
        return base
    k = kept_fetches(daily=(scope == "daily"))
    return (f"SELECT l.*, k.snapshot_date FROM ({base}) l JOIN ({k}) k ON l.fetch_id = k.fetch_id "
            f"AND k.dataset = '{reg.dataset}'")


def conformed(reg: Registry, scope: str = "all") -> str:
    """The 13 conformed columns of a registry with dataset label, order, line_id, snapshot_date."""
    have = set(reg.columns)
    rename = {"domicilio": "direccion" if "direccion" in have else "domicilio",
              "cod_area": "cod_tel" if "cod_tel" in have else "cod_area"}
    out = []
    for c in ("cod_loc", "idprovincia", "iddepartamento", "categoria", "provincia", "localidad", "nombre",
              "domicilio", "cp", "cod_area", "telefono", "mail", "web"):
        src = rename.get(c, c)
        out.append(f"{src} AS {c}" if src in have else f"CAST(NULL AS VARCHAR) AS {c}")
    day = "snapshot_date" if scope != "all" else "CAST(NULL AS DATE) AS snapshot_date"
    return (f"SELECT '{reg.label}' AS dataset, {reg.order} AS registry_order, line_id, {day}, "
            f"fuente, {', '.join(out)} FROM ({lines(reg, scope)})")


def cleaned(scope: str = "current") -> str:
    """Directory rows (no id) of all registries."""
    parts = []
    for reg in REGISTRIES:
        parts.append(
            f"SELECT dataset, registry_order, line_id, snapshot_date, fuente, "
            f"{integer_value('cod_loc')} AS cod_localidad, {integer_value('idprovincia')} AS id_provincia, "
            f"{integer_value('iddepartamento')} AS id_departamento, categoria, provincia, localidad, nombre, "
            f"domicilio, {postal_code('cp')} AS codigo_postal, {merged_phone('cod_area', 'telefono')} "
            f"AS numero_de_telefono, {email('mail')} AS mail, {web('web')} AS web, "
            f"{integer_fails('cod_loc')} AS bad_cod_localidad, {integer_fails('idprovincia')} AS bad_id_provincia, "
            f"{integer_fails('iddepartamento')} AS bad_id_departamento "
            f"FROM ({conformed(reg, scope)})")
    return " UNION ALL ".join(parts)


def all_lines(columns: list[str], scope: str = "all", registries=REGISTRIES) -> str:
    """dataset, line_id and the named raw columns of the registries (NULL where absent)."""
    parts = []
    for reg in registries:
        cols = ", ".join(c if c in reg.columns else f"CAST(NULL AS VARCHAR) AS {c}" for c in columns)
        day = "snapshot_date" if scope != "all" else "CAST(NULL AS DATE) AS snapshot_date"
        parts.append(f"SELECT '{reg.label}' AS dataset, line_id, fetch_id, {day}, {cols} FROM ({lines(reg, scope)})")
    return " UNION ALL ".join(parts)
