"""Stand-ins for players at risk, against a plain loop over each team."""

import random
from collections import defaultdict
from datetime import date

from squadlens.plans.rotation import plan_rotation_frame


def _plain(players, minutes, injured, alerts):
    best = {}
    for player, score in alerts:
        best[player] = max(best.get(player, 0), round(score, 9))
    codes = lambda position: {position[i:i + 2] for i in range(0, len(position), 2)}
    taken, out = set(), {}
    about = {p[0]: p for p in players}
    for player in sorted(best, key=lambda p: (-best[p], p)):
        _, name, team, position = about[player]
        fits = [(minutes[i], i, n) for i, n, t, pos in players
                if team and position and t == team and pos and codes(pos) & codes(position)
                and i not in best and i not in injured and i not in taken]
        used, standin, standin_name = min(fits) if fits else (None, None, None)
        taken.add(standin)
        out[player] = (player, name, team, position, best[player], standin, standin_name, used)
    return out


def test_everyone_gets_the_most_rested_free_player(spark):
    rng = random.Random(5)
    positions = ["GK", "DF", "MF", "FW", "MFFW", "DFMF", None]
    players = [(i, f"P{i}", rng.choice(["A", "B", "A + B", None]), rng.choice(positions)) for i in range(1, 161)]
    rows = [(rng.randrange(1, 161), rng.choice([None, 0, 90, 90, 400, 900])) for _ in range(200)]
    minutes = defaultdict(int)
    for player, value in rows:
        minutes[player] += value or 0
    alerts = [(i, rng.choice([0.5, 0.6, 0.61])) for i in rng.choices(range(1, 161), k=60)]
    day, back = date(2024, 6, 1), date(2024, 8, 1)
    events = [(1, day, back), (2, day, day), (3, day, None), (4, date(2024, 7, 2), back)] + [(i, day, back) for i in range(100, 130)]
    injured = {player for player, start, end in events if start <= date(2024, 6, 30) and end == back}
    got = plan_rotation_frame(
        spark.createDataFrame(players, "player_id long, player_name string, team string, position string"),
        spark.createDataFrame(rows, "player_id long, minutes_played int"),
        spark.createDataFrame([(*e, 5) for e in events], "player_id long, injury_date date, return_date date, days_out int"),
        spark.createDataFrame(alerts, "player_id long, risk_score double")).collect()
    want = _plain(players, minutes, injured, alerts)
    assert {r.player_id: tuple(r) for r in got} == want and len(got) == len(want)
    assert any(r.standin_id for r in got) and any(r.team and r.position and not r.standin_id for r in got)
