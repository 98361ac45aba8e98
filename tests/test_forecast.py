"""Forecasts never see later events, and their AUC is a share of pairs."""

import datetime
import random
from squadlens.plans.forecast import forecast_backtest
from squadlens.sources import tables as T


def test_later_events_change_nothing_before(spark, tmp_path):
    # Made-up players, some of whom are injured again and again.
    rng = random.Random(6)
    players = [(i, 1980 + i % 25) for i in range(150)]
    days = [(i, datetime.date(2019, 7, 1) + datetime.timedelta(rng.randrange(1800))) for i, _ in players
            for _ in range(rng.randrange(7) if i % 3 else 0)]
    later = [(i, datetime.date(2023, 8, 1)) for i in range(0, 150, 2)]

    def backtest(name, events):
        folder = str(tmp_path / name)
        spark.createDataFrame(players, "player_id long, year_born int").write.parquet(T.table_path(folder, T.PLAYERS))
        spark.createDataFrame([(i, d, 9, "knee") for i, d in events], "player_id long, injury_date date, days_out int, "
                              "injury_category string").write.parquet(T.table_path(folder, T.EVENTS))
        return {r.season: tuple(r) for r in forecast_backtest(spark, folder, f"{folder}/out").collect()}

    one, two = backtest("one", days), backtest("two", days + later)
    assert list(sorted(one)) == ["21/22", "22/23", "23/24"] and [one[s][3] for s in sorted(one)] == [150, 300, 450]
    assert {s: one[s] for s in ("21/22", "22/23")} == {s: two[s] for s in ("21/22", "22/23")} and one["23/24"] != two["23/24"]
    assert one["23/24"][5] > 0.6  # who was injured before is injured again
    coming = spark.read.parquet(f"{tmp_path}/one/out/forecast")
    assert coming.count() == 150 and coming.where("injury_probability between 0 and 1").count() == 150
