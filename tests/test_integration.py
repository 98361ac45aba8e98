"""Injury integration and a new installation, on made-up reports and the smallest tables."""

import datetime
from collections import defaultdict
from decimal import Decimal

import pytest

from squadlens.functions.injury_text import title_name_key
from squadlens.plans import ingest
from squadlens.plans.integration import integrate_injury_extracts, load_events, season_dashboard
from squadlens.plans.ingest import match_reports, parse_reports
from squadlens.sources import tables as T

DAY = datetime.date
EXTRACTED = DAY(2024, 6, 30)
REPORT = "player_name string, season_injured string, injury string, injured_since string, injured_until string, " \
         "duration string, league string, extract_date date"
# Invented players and reports.
PLAYERS = [(1, "Ana O'Lund", "Reds", "L1"), (2, "Bo Ek", "Blues", "L1"), (3, "Bo Ek", "Greens", "L2"), (4, "Cy Dal", "Reds", "L1")]


@pytest.fixture(scope="module")
def players(spark):
    return spark.createDataFrame(PLAYERS, "player_id long, player_name string, team string, league string")


def test_reports_are_parsed_and_matched(spark, players):
    def report(name="Cy Dal", season="23/24", injury="Knock", since="Jun 1, 2023", until="June 9, 2023", days="9 days"):
        return name, season, injury, since, until, days, "x", EXTRACTED

    rows = [
        report("ana olund"),  # without the apostrophe the l is small: another name
        report(" ANA O'LUND ", "2023/24", "Torn ACL", days="91 days"),
        report("Bo Ek", "2023-24", "Hamstring strain", days="28 days"),                     # namesakes get one each
        report(season=" ", since="Aug 1, 2023", injury="Back spasm", days="7 days"),        # season from the date
        report(season=None, since="Feb 30, 2023", injury="Sore arm", days="1 day"),         # no such date: season as asked
        report(season=None, since="Jul 31, 2023"), report(season="22/23"),                  # other seasons
        report(days="0 days"), report(days="?"), report(days=None), report("Al"), report("Nobody Known"),
        report(injury="Groin problem"), report(injury="Groin problem"),                     # repeats count each time
    ]
    got = match_reports(parse_reports(spark.createDataFrame(rows, REPORT)), players)
    events = [(r.player_id, r.injury_category, r.severity, r.days_out, r.season, r.injury_date) for r in got.collect()]
    june = DAY(2023, 6, 1)
    assert sorted(events, key=str) == sorted([
        (1, "knee", "career-threatening", 91, "23/24", june),
        (2, "hamstring", "moderate", 28, "23/24", june), (3, "hamstring", "moderate", 28, "23/24", june),
        (4, "back", "minor", 7, "23/24", DAY(2023, 8, 1)), (4, "upper_body", "minor", 1, "23/24", None),
        (4, "groin", "moderate", 9, "23/24", june), (4, "groin", "moderate", 9, "23/24", june)], key=str)
    assert got.select("injury_id").distinct().count() == len(events) == 7


def test_events_of_many_namesakes_are_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "EVENTS_PER_TASK", 100, raising=False)
    # Invented players and reports: 40 names, each with 4 players and 10 reports.
    names = [f"Ana Lund{i}" for i in range(40)]
    players = spark.createDataFrame([(i, names[i % 40], "Reds", "L1") for i in range(160)], "player_id long, player_name string, team string, league string")
    reports = spark.createDataFrame([(name, "23/24", "Knock", "Jun 1, 2023", None, f"{d} days", "L1", EXTRACTED)
                                     for name in names for d in range(1, 11)], REPORT)
    _, events = load_events(reports, players, str(tmp_path / "events"))
    assert events.count() == events.select("injury_id").distinct().count() == 1600
    # More parts than the shuffle partitions that the reports alone would fill.
    assert len(events.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def _stored_summary(spark, folder, players, rows):
    players.write.parquet(T.table_path(folder, T.PLAYERS))
    schema = ", ".join(f"{name} {kind}" for name, kind in T.TABLE_CONTRACTS[T.SUMMARY])
    spark.createDataFrame(rows, schema).write.parquet(T.table_path(folder, T.SUMMARY))


def test_integration_upserts_and_repeats(spark, tmp_path, players):
    old = datetime.datetime(2023, 1, 1)
    kept = (9, 5, 50, Decimal("0.500"), Decimal("1.00"), 1, 1, 1, 1, DAY(2020, 1, 1), Decimal("10.0"), True, old, old)
    data = str(tmp_path / "data")
    _stored_summary(spark, data, players, [kept, (1, *kept[1:])])
    # One extract lacks a column, the other has them in another order and one more.
    spark.createDataFrame([("Ana O'Lund", "Calf strain", "Jan 1, 2022", "10 days"), ("Ana O'Lund", "Knee", "Jan 1, 2023", "20 days"),
                           ("Ana O'Lund", "Knee", "Jul 1, 2024", "20 days")],  # after the reporting date: not summarized
                          "player_name string, injury string, injured_since string, duration string").write.parquet(f"{tmp_path}/one")
    spark.createDataFrame([("3 days", "Ankle", "Cy Dal", "Mar 3, 2024", 1)],
                          "duration string, injury string, player_name string, injured_since string, page int").write.parquet(f"{tmp_path}/two")
    extracts = {"L1": f"{tmp_path}/one", "L2": f"{tmp_path}/two"}
    now = datetime.datetime(2024, 7, 1)
    got = {r.player_id: tuple(r) for r in integrate_injury_extracts(spark, extracts, data, f"{tmp_path}/run1", now=now).collect()}
    frequency, none = Decimal("2.00"), 0
    assert got == {
        9: kept,
        1: (1, 2, 30, Decimal("1.000"), frequency, 1, 1, none, none, DAY(2023, 1, 1), Decimal("15.0"), False, old, now),
        4: (4, 1, 3, Decimal("0.603"), Decimal("1.00"), none, none, 1, none, DAY(2024, 3, 3), Decimal("3.0"), False, now, now)}
    # Again on its own result: only updated_at changes.
    players.write.parquet(T.table_path(f"{tmp_path}/again", T.PLAYERS))
    spark.read.parquet(f"{tmp_path}/run1/{T.SUMMARY}").write.parquet(T.table_path(f"{tmp_path}/again", T.SUMMARY))
    again = integrate_injury_extracts(spark, extracts, f"{tmp_path}/again", f"{tmp_path}/run2", now=now + datetime.timedelta(1))
    assert {r.player_id: tuple(r)[:-1] for r in again.collect()} == {i: r[:-1] for i, r in got.items()}
    assert spark.read.json(f"{tmp_path}/run1/report").first().reports_matched == 4


def test_dashboard_from_raw_tables(spark, sf0001, tmp_path):
    got = {r.player_name: r for r in season_dashboard(spark, sf0001, str(tmp_path)).collect()}
    stats = {r.player_name: r for r in T.load(spark, str(tmp_path), T.PLAYERS).join(
        T.load(spark, str(tmp_path), T.PERFORMANCE), "player_id").collect()}
    assert set(got) == {name for name, r in stats.items() if (r.minutes_played or 0) > 360}
    keys = {r[0]: r[1] for r in T.load(spark, str(tmp_path), T.PLAYERS).select("player_name", title_name_key("player_name")).collect()}
    injuries = defaultdict(int)
    for r in parse_reports(T.load(spark, sf0001, T.INJURY_REPORTS), None).select("name_key", "injury_date").collect():
        injuries[r.name_key] += r.injury_date is not None and r.injury_date <= DAY(2024, 6, 30)
    assert {name: r.career_injuries for name, r in got.items()} == {name: injuries[keys[name]] for name in got}
    assert any(injuries.values()) and all(r.last_injury_date is None for r in got.values() if not r.career_injuries)
