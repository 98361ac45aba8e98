"""Text files of mixed encoding: no line is lost, damaged ones are set aside with a reason."""

from pyspark.sql import types as TY

from squadlens.plans.stats_files import load_stats_folder

SCHEMA = TY.StructType([TY.StructField("player", TY.StringType()), TY.StructField("min", TY.LongType()),
                        TY.StructField("goals", TY.DoubleType())])


def _land(folder, league, content):
    (folder / f"comp={league}").mkdir(parents=True)
    (folder / f"comp={league}" / "rows.txt").write_bytes(content)


def test_every_line_is_loaded_or_rejected(spark, tmp_path):
    # Made-up rows, some of them damaged on purpose.
    _land(tmp_path / "in", "North", 'player;min;goals\n"Zoë; ""Z""";90;1.5\n"";;\nAnn;90x;1\nBob\n'.encode())
    _land(tmp_path / "in", "South", '"player";"min";"goals"\r\nJosé;10;\r\nJosé;5;2\r\nEve;1;2;3\r\n'.encode("latin-1"))
    _land(tmp_path / "in", "West", b"name;min;goals\nAnn;1;1\n")
    got = load_stats_folder(spark, str(tmp_path / "in"), SCHEMA, str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect())) == [
        ("North", "utf-8", 4, 2, 2, 2, 90), ("South", "latin-1", 3, 2, 1, 1, 15), ("West", "utf-8", 2, 0, 2, 0, 0)]
    loaded = spark.read.parquet(str(tmp_path / "out" / "stat_extract.parquet")).select("player", "min", "goals")
    assert [f.dataType for f in loaded.schema] == [f.dataType for f in SCHEMA]
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(
        [('Zoë; "Z"', 90, 1.5), ("", None, None), ("José", 10, None), ("José", 5, 2.0)], key=str)
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected.parquet"))
    assert {(r.text, r.reason) for r in rejected.collect()} == {
        ("Ann;90x;1", "min is not bigint: 90x"), ("Bob", "wrong number of fields"), ("Eve;1;2;3", "wrong number of fields"),
        ("name;min;goals", "unexpected header"), ("Ann;1;1", "unexpected header")}
