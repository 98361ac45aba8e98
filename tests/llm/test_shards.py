"""The shuffle keeps every row, cuts equal shards and depends on its seed."""

from collections import Counter, defaultdict

from squadlens.llm import shards

SCHEMA = "doc_id long, text string, bucket int, shard string"


def _shuffled(spark, rows, path, **options):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    shards.write_shuffled(docs, str(path), **options)
    return shards.read_shards(spark, str(path))


def test_every_row_has_one_place(spark, tmp_path):
    # Rows without id, repeated rows, missing, empty and long texts; columns named like the result's.
    rows = [(i, f"text {i}", i, "x") for i in range(500)] + [(None, None, 1, None)] * 200 + [(7, "", 2, "y")] * 101
    rows.append((999, "long " * 50_000, 3, "z"))
    got = _shuffled(spark, rows, tmp_path / "a", bucket_bytes=20_000).collect()
    assert Counter(tuple(r.document) for r in got) == Counter(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert sorted(slots) == list(range(8)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_order_is_random_and_repeatable(spark, tmp_path):
    rows = [(i, "t", 0, "") for i in range(4000)]

    def order(name, seed):
        got = _shuffled(spark, rows, tmp_path / name, seed=seed, bucket_bytes=50_000).orderBy("shard", "slot").collect()
        return [r.document.doc_id for r in got]

    one, again, other = order("one", 1), order("again", 1), order("other", 2)
    assert one == again and one != other
    # A random order moves a row by a third of the table on average, and leaves hardly any neighbours together.
    assert 0.3 < sum(abs(i - d) for i, d in enumerate(one)) / 4000 ** 2 < 0.37
    assert sum(abs(a - b) == 1 for a, b in zip(one, one[1:])) < 20


def test_few_rows_and_none(spark, tmp_path):
    got = _shuffled(spark, [(1, "a", 0, ""), (2, "b", 0, "")], tmp_path / "few").collect()
    assert sorted(r.document.doc_id for r in got) == [1, 2] and {r.slot for r in got} == {0}
    assert _shuffled(spark, [], tmp_path / "none").count() == 0


def test_report_on_stored_documents(spark, tmp_path):
    spark.createDataFrame([(1, "é", 0, ""), (2, None, 0, "")], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in shards.shuffled_shards(spark, str(tmp_path)).collect()}
    assert [got[i].size for i in (1, 2)] == [3, 1] and got[2].text_crc32 == 0 and got[1].law == "rows"
