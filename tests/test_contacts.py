"""Mailing list, mended places and cut-off downloads against plain versions."""

import re
from collections import Counter, defaultdict

from padron.plans import contacts, downloads
from padron.plans.directory import build_venue_directory
from tests.conftest import assert_same_rows, sql_rows


def test_incomplete_downloads(spark, dataset_dir):
    assert_same_rows(downloads.incomplete_downloads(spark, dataset_dir),
                     sql_rows(dataset_dir, downloads.INCOMPLETE_DOWNLOADS_SQL))


def test_mailing_list_and_repaired_places(spark, dataset_dir):
    venues = build_venue_directory(spark, dataset_dir, "2024-06-09 08:00:00").collect()
    addresses = defaultdict(set)
    for v in venues:
        for part in re.split(r"[\s,;]+", v.mail or ""):
            if part.count("@") == 1 and part[0] != "@" != part[-1]:
                addresses[part.lower()].add(v.id_centro_cultural)
    assert {r.address: r.centros for r in contacts.mailing_list(spark, dataset_dir).collect()} == {
        a: sorted(ids) for a, ids in addresses.items()}

    usual = {c: defaultdict(Counter) for c in contacts.PLACES}
    for v in venues:
        for c, place in contacts.PLACES.items():
            if v[c] is not None and None not in (key := tuple(v[p] for p in place)):
                usual[c][key][v[c]] += 1
    want = {}
    for v in venues:
        if gaps := sorted(c for c in contacts.PLACES if v[c] is None):
            found = {c: min(((-n, x) for x, n in usual[c].get(tuple(v[p] for p in contacts.PLACES[c]), {}).items()),
                            default=(0, None))[1] for c in gaps}
            row = v.asDict() | found
            fits = all(len((row[c] or "").rstrip(" ")) <= n for c, n in contacts.CENTROS_CULTURA.max_length.items())
            want[v.id_centro_cultural] = (
                *(row[c] for c in ("cod_localidad", "id_provincia", "id_departamento", "categoria", "provincia")),
                [c for c in gaps if found[c] is not None], fits and None not in [row[c] for c in contacts.PLACES])
    got = {r.id_centro_cultural: tuple(r)[1:] for r in contacts.repaired_places(spark, dataset_dir).collect()}
    assert got == want and any(r[-2] for r in want.values())
