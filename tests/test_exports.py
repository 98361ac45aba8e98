"""Text exports read back without loss."""

import datetime
import glob
from decimal import Decimal

from squadlens.plans.exports import describe_export
from squadlens.sources.files import export_text, read_text

TEXTS = [None, "", " ", "  outer ", '"', 'say "so"', '""', ",", "a\nb", "a\r\nb", "\r", "\\", "tail\\", "#", "Rúben", "null", "\t"]
SCHEMA = ("n long, `odd name` string, d double, m decimal(12,3), day date, t timestamp, yes boolean, "
          "list array<string>, pair struct<a: string, b: int>")


def _rows():
    when = datetime.datetime(2024, 2, 29, 12, 30, 1, 123456)
    full = [(i, text, 0.1 + 0.2 * i, Decimal("12345.678"), when.date(), when, i % 2 == 0, [text, "x"], (text, None))
            for i, text in enumerate(TEXTS)]
    return full + [(99, *[None] * 8)]


def test_every_value_survives(spark, tmp_path):
    df = spark.createDataFrame(_rows(), SCHEMA).repartition(3)
    export_text(df, str(tmp_path / "out"))
    back = read_text(spark, str(tmp_path / "out"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect()) and back.dtypes == df.dtypes
    assert tuple(describe_export(back, "all").first()) == ("all", len(TEXTS) + 1, 9, 9)


def test_empty_result_keeps_its_header_and_replaces_the_export(spark, tmp_path):
    df = spark.createDataFrame(_rows(), SCHEMA)
    for rows in (df, df.limit(0)):
        export_text(rows, str(tmp_path / "out"))
    text = "".join(open(f).read() for f in glob.glob(f"{tmp_path}/out/*.csv"))
    assert text == "n,odd name,d,m,day,t,yes,list,pair\n"
    assert tuple(describe_export(read_text(spark, str(tmp_path / "out"), df.schema), "none").first()) == ("none", 0, 9, 0)
