"""The corpus jobs as run on a folder of stored tables, and the whole pipeline, on small
made-up rows."""

import hashlib
import os
import random

import pytest

import corpus_pipeline
from squadlens.llm import languages, line_runs, shingle_join, suffix_runs, toxicity

needs_vocabulary = pytest.mark.skipif(
    not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")),
    reason="TOKENIZER_DIR names no vocabulary")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def _prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice("river stone cloud bridge garden lamp winter paper silver road".split()) + rng.choice("aeiou")
                    for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    line = "this line stands in many of the documents"
    rows = [(i, _prose(i), "en", "web", 0) for i in range(40)]
    rows += [(40 + i, f"{_prose(40 + i)}\n{line}", "en", "web", 0) for i in range(4)]
    rows += [(50, rows[0][1], None, None, None), (51, rows[1][1] + " more", "en", "web", 0),
             (52, None, "en", "web", 0), (53, "", None, "web", 0),
             (54, _prose(54, 20) + " " + _prose("item", 30) + " " + _prose(55, 20), "en", "web", 0)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, _prose("item", 30)), (2, None)], "item_id long, text string") \
        .write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_line_report(spark, folder, texts):
    got = {r.doc_id: tuple(r)[1:4] for r in line_runs.repeated_line_report(spark, folder).collect()}
    want = {i: (t.count("\n") + 1, 0, sha(t)) for i, t in texts.items()}
    want |= {i: (2, 1, sha(texts[i].split("\n")[0])) for i in (40, 41, 42)}
    assert got == want


def test_repeated_string_report(spark, folder, texts):
    got = {r.doc_id: r for r in suffix_runs.repeated_string_report(spark, folder).collect()}
    assert got.keys() == texts.keys()
    assert (got[50].n_removed, got[50].n_spans, got[50].kept_sha256) == (len(texts[50]), 1, sha(""))
    assert (got[51].n_removed, got[51].kept_sha256) == (len(texts[1]), sha(" more"))
    assert (got[0].n_bytes, got[0].n_removed, got[0].kept_sha256) == (len(texts[0]), 0, sha(texts[0]))


def test_link_report(spark, folder, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.linked_documents(spark, folder).collect()}
    assert got.keys() == texts.keys() and got[52] == (0, 52)
    assert {i: c for i, (_, c) in got.items() if c != i} == {50: 0, 51: 1}


def test_held_out_reports(spark, folder, texts):
    import zlib
    for job, parts, fold in ((languages.held_out_languages, 4, 2), (toxicity.held_out_toxicity, 5, 0)):
        got = job(spark, folder).collect()
        assert {r.doc_id: r.held_out for r in got} == {i: zlib.crc32(str(i).encode()) % parts == fold for i in texts}
        assert all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == 0 for r in got)  # no label is toxic


@needs_vocabulary
def test_pipeline_keeps_clean_documents(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.schema.simpleString() == docs.schema.simpleString()
        docs = corpus_pipeline.stored(result, "stage")
        kept[name] = {r.doc_id for r in docs.collect()}
    everything = {*range(44), *range(50, 55)}
    assert kept["toxicity"] == kept["line dedup"] == everything
    assert kept["near duplicates"] == everything - {50, 51}
    assert kept["benchmark decontamination"] == everything - {50, 51, 54}
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == kept["benchmark decontamination"]


@needs_vocabulary
def test_pipeline_stages_on_odd_rows(spark, folder):
    odd = spark.createDataFrame([(1, "a b", 7), (1, "a b", 7), (None, None, 7), (2, None, None), (None, "x " * 3000, 7)],
                                "doc_id long, text string, documents int")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, folder).count() > 0
        assert stage(spark, odd.limit(0), folder).count() == 0
