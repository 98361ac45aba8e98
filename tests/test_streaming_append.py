"""Appending injury events: repeats are skipped, with or without Spark's success marker."""

import pytest
from pyspark.sql import functions as F

from squadlens.streaming.injury_stream import REPORT_SCHEMA, append_new_events, new_events, read_events


@pytest.mark.parametrize("marker", ["true", "false"])
def test_repeated_batch_adds_nothing(spark, tmp_path, marker):
    # Made-up reports for the test.
    rows = [("Ann Bo", "23/24", "Knee injury", "Sep 1, 2023", "Sep 20, 2023", "19 days", "L1"),
            ("Cy Dee", "23/24", "Hamstring strain", "Oct 1, 2023", "Oct 11, 2023", "10 days", "L1")]
    reports = spark.createDataFrame([(*r, None) for r in rows], REPORT_SCHEMA)
    players = spark.createDataFrame([(1, "Ann Bo", "T1", "L1"), (2, "Cy Dee", "T2", "L1")],
                                    "player_id long, player_name string, team string, league string")
    path, setting = str(tmp_path / "events"), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(setting, marker)
    try:
        append_new_events(reports.filter(F.col("player_name") == "Ann Bo"), players, path)
        append_new_events(reports, players, path)
        append_new_events(reports, players, path)
    finally:
        spark.conf.unset(setting)
    assert (tmp_path / "events" / "_SUCCESS").exists() == (marker == "true")
    assert sorted(r["player_id"] for r in read_events(spark, path).collect()) == [1, 2]


def test_batches_send_no_table_through_the_driver(spark, tmp_path, capsys):
    # Made-up reports for the test.
    reports = spark.createDataFrame([("Ann Bo", "23/24", "Knee injury", "Sep 1, 2023", "Sep 20, 2023", f"{n} days", "L1", None)
                                     for n in (5, 6)], REPORT_SCHEMA)
    players = spark.createDataFrame([(1, "Ann Bo", "T1", "L1")], "player_id long, player_name string, team string, league string")
    path = str(tmp_path / "events")
    append_new_events(reports.filter("duration = '5 days'"), players, path)
    events = new_events(reports, players, path)
    assert [r.days_out for r in events.collect()] == [6]
    events.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
