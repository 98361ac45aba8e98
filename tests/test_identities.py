"""Players of the raw extract, against a plain comparison of every row with every player."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from squadlens.plans.identities import ROW_OWNERS, identify_players, repaired_name, row_owners
from squadlens.sources import tables as T


def _repaired(name):
    try:
        return name.encode("latin-1").decode("utf-8").strip()
    except UnicodeError:
        return name.strip()


def test_names_are_repaired(spark):
    names = ["JosÃ© Ek", "José Ek", " Bo ", "Łukas Ã©", "Ã", "", "Ana\tLund\n", "Ï\u0080", None]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "name string").coalesce(1)
           .select(repaired_name(F.col("name"))).collect()]
    assert got == [None if n is None else _repaired(n) for n in names]


def test_rows_without_nation_or_birth_year(spark):
    rows = [(5, "A", "x", 1990), (2, "A", "x", None), (3, "A", None, 1990), (9, "A", None, None),  # one player
            (10, "B", "x", 1990), (11, "B", "y", 1990), (12, "B", None, 1990), (13, "B", "x", None),  # 12: either
            (20, "C", None, None), (21, "C", None, None),  # nobody is known by this name
            (30, "D", "x", 1990), (31, "D", "y", None), (32, "D", None, 1991)]  # contradictions
    got = row_owners(spark.createDataFrame(rows, "rk long, player string, nation string, born long")).collect()
    assert {r.rk: r.first_rk for r in got} == {5: 2, 2: 2, 3: 2, 9: 2, 10: 10, 11: 11, 12: 12, 13: 10,
                                               20: 20, 21: 21, 30: 30, 31: 31, 32: 32}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_extract(spark, tmp_path, sf0001, folder):
    data = os.path.join(os.path.dirname(sf0001), folder)
    if not os.path.isdir(data):
        pytest.skip(f"no folder {folder}")
    rows = {r.rk: r for r in T.load(spark, data, T.STAT_EXTRACT)
            .select("rk", "player", "nation", "born", "pos", "squad", "comp", "mp", "min").collect()}
    known = defaultdict(set)
    for r in rows.values():
        if r.nation is not None and r.born is not None:
            known[_repaired(r.player)].add((r.nation, r.born))
    groups = defaultdict(list)
    for rk, r in rows.items():
        name = _repaired(r.player)
        fits = [k for k in known[name] if r.nation in (None, k[0]) and r.born in (None, k[1])]
        groups[(name, *fits[0]) if len(fits) == 1 else (name, rk)].append(rk)
    names = defaultdict(int)
    for key in groups:
        names[key[0]] += 1
    want = {}
    for key, rks in groups.items():
        own = [rows[rk] for rk in sorted(rks)]
        first = lambda column: next((r[column] for r in own if r[column] is not None), None)
        distinct = lambda column: sorted({r[column] for r in own if r[column] is not None})
        want[min(rks)] = (min(rks), key[0], first("nation"), first("born"), first("pos"), distinct("squad"), distinct("comp"),
                          sum(r.mp or 0 for r in own), sum(r["min"] or 0 for r in own), len(own), names[key[0]] - 1)
    got = identify_players(spark, data, str(tmp_path)).collect()
    assert {r.first_rk: tuple(r) for r in got} == want and len(got) == len(want)
    stored = T.load(spark, str(tmp_path), T.PLAYERS).join(T.load(spark, str(tmp_path), T.PERFORMANCE), "player_id")
    assert {r.player_id: (r.player_name, r.minutes_played) for r in stored.collect()} == {i: (w[1], w[8]) for i, w in want.items()}
    assert {r.rk: r.first_rk for r in T.load(spark, str(tmp_path), ROW_OWNERS).collect()} == \
        {rk: min(rks) for rks in groups.values() for rk in rks}
