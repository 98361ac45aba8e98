"""Likely players for unmatched report names, against a comparison of all pairs."""

import random

from squadlens.functions.injury_text import title_name_key
from squadlens.operators.similar_text import similar_pairs
from squadlens.plans.name_resolution import resolve_injury_names, resolve_names_frame
from squadlens.sources import tables as T


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_similar_pairs_are_found(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(8))) for _ in range(250)}
    left, right = ([w for w in words if rng.random() < 0.6] for _ in range(2))
    got = similar_pairs(spark.createDataFrame([(w,) for w in left + [None]], "a string"),
                        spark.createDataFrame([(w,) for w in right + [None]], "b string"), "a", "b")
    want = {(a, b, _distance(a, b)) for a in left for b in right if _distance(a, b) <= 2}
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_nearest_players_and_namesakes(spark):
    players = spark.createDataFrame([(1, "Ana Lund"), (2, "Ana Lund"), (3, "Ana Land"), (4, "Bo Ek"), (5, "Óli Ås")],
                                    "player_id long, player_name string")
    names = ["ana lunt", "Ana  Lunt", "Bo Ek", "bo ek ", "Oli Ås", "Nobody Known", "Nobody Known", "ANA LUND"]
    got = {tuple(r) for r in resolve_names_frame(spark.createDataFrame([(n,) for n in names], "player_name string"),
                                                 players).collect()}
    assert got == {("Ana Lunt", 1, 1, "Ana Lund", 1, 2), ("Ana Lunt", 1, 2, "Ana Lund", 1, 2),
                   ("Ana  Lunt", 1, 1, "Ana Lund", 1, 2), ("Ana  Lunt", 1, 2, "Ana Lund", 1, 2),
                   ("Oli Ås", 1, 5, "Óli Ås", 1, 1), ("Nobody Known", 2, None, None, None, 0)}


def test_stored_reports_against_all_pairs(spark, sf0001):
    key = lambda table: T.load(spark, sf0001, table).select(title_name_key("player_name")).collect()
    known = {r[0] for r in key(T.PLAYERS)}
    plain = lambda name: " ".join(name.lower().split())
    near = {}
    for name in {r[0] for r in key(T.INJURY_REPORTS)} - known:
        best = min(_distance(plain(name), plain(k)) for k in known)
        near[name] = best if best <= 2 else None
    assert near and {r.unmatched_name: r.distance for r in resolve_injury_names(spark, sf0001).collect()} == near
