"""Corpus operators against plain Python over small, made-up rows: missing and empty
texts, repeated rows, ties, long texts, empty tables and clashing column names."""

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from squadlens.llm import (decontamination, fingerprints, languages, licenses, line_runs, packing, shingle_join,
                           suffix_runs, token_files, toxicity)
from squadlens.llm.components import components
from squadlens.llm.tokens import WordEncoder, encoder

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")


def _words(rng, n):
    return " ".join(rng.choice("alder birch cedar elm fir hazel larch maple oak pine rowan willow".split())
                    + str(rng.randrange(40)) for _ in range(n))


def _made_up_texts():
    rng = random.Random(3)
    shared, line = _words(rng, 30), "  A Line That Several Documents Repeat\t"
    texts = [_words(rng, rng.randrange(1, 120)) for _ in range(30)]
    texts += [texts[0], texts[0], texts[1] + " one more", f"{texts[2]}\n{line}\n{shared}", f"{line}\nx\n{shared}",
              f"{line.lower()}\n\n", shared.upper(), "", None, "x", "   ", "é" * 60, "é" * 61 + "\n" + shared,
              _words(rng, 5000), "ab " * 300, "ab " * 301]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return _made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # An extra column with the name of a result column must not disturb anything.
    return spark.createDataFrame([(i, t, -1) for i, t in texts], "doc_id long, text string, n_lines int").repartition(5)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_repeated_lines_stay_in_the_last_document(docs, none, texts):
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, t in texts:
        for x in (t or "").split("\n"):
            holders[key(x)].add(i)
    gone = lambda i, x: len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and i < max(holders[key(x)])
    want = {i: ("\n".join(x for x in (t or "").split("\n") if not gone(i, x)), len((t or "").split("\n")))
            for i, t in texts}
    got = {r.doc_id: (r.text, r.n_lines) for r in line_runs.clean_corpus_lines(docs, batches=5).collect()}
    assert got == want and any(w[0] != (t or "") for w, (_, t) in zip(want.values(), texts))
    assert line_runs.clean_corpus_lines(none).count() == 0


def test_repeated_line_rows_without_id_or_twice(spark):
    line = "this line is long enough to count"
    rows = [(1, line), (1, line), (None, line), (7, line)]
    got = line_runs.clean_corpus_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, line), (1, ""), (1, ""), (7, line)]


def _sets(texts, n):
    out = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        out[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    return out


def _groups(sets, percent):
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("words,percent", [(4, 85), (2, 30)])
def test_similarity_join_loses_no_link(docs, none, texts, words, percent):
    sets = _sets(texts, words)
    want = {i: (len(s), _groups(sets, percent)[i]) for i, s in sets.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in shingle_join.link_documents(docs, words, percent).collect()}
    assert got == want
    assert shingle_join.link_documents(none).count() == 0


def test_each_search_of_the_similarity_join_compares_other_neighbours(spark, monkeypatch):
    # Made-up texts that share a passage and are just too different to link.
    passage = " ".join(f"common{i}" for i in range(369))
    texts = [(d, passage + "".join(f" own{d}x{i}" for i in range(34))) for d in range(60)]
    searches, verified = [], shingle_join.verified

    def recorded(pairs, *others):
        searches.append({(r.a, r.b) for r in pairs.collect()})
        return verified(pairs, *others)

    monkeypatch.setattr(shingle_join, "verified", recorded)
    got = shingle_join.link_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in got)
    assert searches[0] and searches[1] - searches[0]


def test_count_tree_keeps_every_pair_that_can_link():
    rng = np.random.default_rng(5)
    sets = [set(rng.integers(0, 300, rng.integers(1, 200)).tolist()) for _ in range(150)]
    sets += [s | {1000} for s in sets[:30]]
    counts = np.array([np.bincount([x % shingle_join.GROUPS for x in s], minlength=shingle_join.GROUPS) for s in sets], np.uint8)
    tree = shingle_join.CountTree(np.array([len(s) for s in sets]), counts)
    found = {frozenset((int(tree.order[a]), int(tree.order[b]))) for a in range(len(sets)) for b in tree.candidates(a)}
    linked = {frozenset((a, b)) for a in range(len(sets)) for b in range(a)
              if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert linked and linked <= found


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 150)] + [(5, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(2, 61)}, **{i: 100 for i in range(101, 150)}}


def test_repeated_strings_go_from_later_documents(docs, none, texts):
    seen, want = set(), {}
    for i, t in texts:
        data = (t or "").encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, s in enumerate(own):
            if s in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(own)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                   bytes(c for c, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in suffix_runs.drop_repeated_strings(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 500
    assert suffix_runs.drop_repeated_strings(none).count() == 0


def test_loser_tree_merges_front_coded_runs():
    rng = np.random.default_rng(2)
    runs, strings = [], []
    for size in (40, 1, 0, 25, 60):
        rows = np.unique(rng.integers(97, 99, (size, suffix_runs.WIDTH)).astype(np.uint8), axis=0)
        rows[:, 12:] = 97
        rows = np.unique(rows, axis=0)
        back, shared = suffix_runs.decoded(*suffix_runs.front_coded(rows)) if len(rows) else (rows, np.zeros(0, int))
        assert (back == rows).all()
        runs.append(([r.tobytes() for r in rows], shared.tolist()))
        strings += runs[-1][0]
    order = list(suffix_runs.merged(runs))
    merged = [runs[run][0][at] for run, at, _ in order]
    assert merged == sorted(strings)
    for before, now, (_, _, shared) in zip(merged, merged[1:], order[1:]):
        assert shared == len(os.path.commonprefix([before, now]))


def test_fingerprints(spark, docs, none, texts):
    rows, order = fingerprints.dealt_in_order(docs)
    assert rows.count() == len(texts) + 1
    got = {r.doc_id: r.f for r in fingerprints.with_fingerprint(docs, "text", "f").collect()}
    assert got[0] == got[30] == got[31] and got[37] == got[38] == [None] * fingerprints.ENTRIES
    same = lambda a, b: sum(x == y is not None for x, y in zip(got[a], got[b]))
    assert same(1, 32) >= 3 > same(1, 3)
    assert fingerprints.with_fingerprint(none, "text", "f").count() == 0
    # Order matters: the same words in another order are less alike than a shared text.
    w = [f"w{i}" for i in range(400)]
    moved = spark.createDataFrame([(1, " ".join(w)), (2, " ".join(w[::-1])), (3, " ".join(w[:360]))], "doc_id long, text string")
    f = {r.doc_id: r.f for r in fingerprints.with_fingerprint(moved, "text", "f").collect()}
    assert sum(a == b for a, b in zip(f[1], f[3])) > 40 > 5 > sum(a == b for a, b in zip(f[1], f[2]))


def test_ranges_of_uneven_ids_hold_about_as_many_documents(spark):
    ids = [-5, *range(6000), 10**15, 10**15 + 1]
    rows, order = fingerprints.dealt_in_order(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string"))
    sizes = [r["count"] for r in rows.where("not __guest").groupBy("__bucket").count().collect()]
    assert sum(sizes) == len(ids) and max(sizes) < 2 * fingerprints.DOCUMENTS_PER_BUCKET
    following = rows.withColumn("next", fingerprints.F.lead("text").over(order)).where("not __guest").collect()
    down = sorted(ids, reverse=True)
    assert {r.text: r.next for r in following} == {str(a): str(b) for a, b in zip(down, down[1:] + down[:1])}


def test_edited_texts_come_from_the_next_document(spark, texts, tmp_path):
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in fingerprints.edit_likeness(spark, str(tmp_path)).collect()}
    down = sorted(texts, reverse=True)
    for (i, t), (_, following) in zip(down, down[1:] + down[:1]):
        t, k = t or "", len(t or "") // 3
        edited = t[:len(t) - k] + (following or "")[:k]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_next <= 1 and (edited != t or got[i].near_edited == 1)
    assert len(got) == len(texts)


def test_leaks_with_other_numbers_and_names(spark):
    item = "A train leaves Lundby at 14 and runs 90 km to Norvik before it returns to Lundby at 20"
    changed = item.replace("Lundby", "Sundby").replace("14", "16").replace("90", "75")
    mixed = item.replace("Lundby", "Sundby", 1)  # one town of the question became two
    other = "A boat leaves the quiet harbour at 14 and sails 90 km to another island before dark falls on us"
    rows = [(1, f"before {item} after"), (2, changed), (3, mixed), (4, other), (5, None), (6, ""), (2, changed)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (None, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.exact for r in decontamination.find_leaks(docs, benchmark, 0.9).collect()}
    assert got == {(1, 7): True, (2, 7): False}
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_in_capitals_and_lower_case(spark):
    item = "A train leaves Lundby at 14 and runs 90 km to Norvik before it returns to Lundby at 20"
    rows = [(1, item.upper()), (2, item.lower()), (3, item.upper().replace("90", "75")), (4, item.upper()[:20])]
    got = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame([(7, item)], "item_id long, text string"), 0.9).collect()
    assert {(r.doc_id, r.covered, r.exact) for r in got} == {(1, 1.0, True), (2, 1.0, True), (3, 1.0, False)}


def test_leaks_of_short_items_and_of_mostly_numbers(spark):
    short, numbers = "What is 17 times 23", "Add 3 5 8 13 21 34 55 89 144 233 and 377"
    names = "Anna Berta Clara Dora Emma Frida Greta Hanna Ida Jana"
    rows = [(1, f"He asked: {short.upper()}?"), (2, short.replace("17", "18")), (3, f"x {numbers}."), (4, "What is 17"),
            (5, numbers.replace("21", "22").replace("89", "90")), (6, f"{names} x"), (7, short)]
    items = [(1, short), (2, numbers), (3, names), (4, "")]
    got = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.covered, r.exact) for r in got} == {
        (1, 1, 1.0, True), (3, 2, 1.0, True), (6, 3, 1.0, True), (7, 1, 1.0, True)}


def test_licence_notices(spark):
    rows = [(1, "x\nLicensed under the Apache License, Version 2.0!\ny"), (2, "licensed under CC-BY-NC 4.0"),
            (3, "The licence was granted to the club under the rules of 2019."), (4, None), (5, ""), (1, "MIT")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.license, r.dice) for r in found} == {
        (1, 1, "Apache-2.0", 1.0), (2, 0, "CC-BY-NC-4.0", 1.0)}


def test_licences_of_no_documents_and_of_documents_with_other_columns(spark):
    schema = "doc_id long, text string, license int, dice string"
    docs = spark.createDataFrame([(1, "Released under the MIT License.", 7, "x"), (None, None, None, None)], schema)
    assert [(r.doc_id, r.license) for r in licenses.scan_licenses(docs).collect()] == [(1, "MIT")]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_licence_notices_across_lines_and_within_lines(spark):
    wording = {name: text for name, text in licenses.TEMPLATES}  # the last, longest one of each licence
    wrapped = lambda name, mark: "\n".join(mark + x for x in textwrap.wrap(wording[name], 60))
    rows = [(1, "import os\n" + wrapped("GPL-3.0", "# ")), (2, wrapped("GPL-2.0", " * ")), (3, wrapped("MIT", "")),
            (4, "Copyright 2020 Ann Lee. Released under the MIT License."), (5, wrapped("BSD-2-Clause", "")),
            (6, wrapped("BSD-3-Clause", "// ").replace("the copyright holder", "Ann Lee")),
            (7, "Released under the MIT License. Licensed under CC BY 4.0.\nReleased under the MIT License."),
            (8, wrapped("ISC", "; ")), (9, wrapped("EPL-2.0", " * ")), (10, "x\n" + wrapped("Unlicense", "# "))]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in found) == [
        (1, 1, "GPL-3.0"), (2, 0, "GPL-2.0"), (3, 0, "MIT"), (4, 0, "MIT"), (5, 0, "BSD-2-Clause"),
        (6, 0, "BSD-3-Clause"), (7, 0, "CC-BY-4.0"), (7, 0, "MIT"), (7, 1, "MIT"),
        (8, 0, "ISC"), (9, 0, "EPL-2.0"), (10, 1, "Unlicense")]
    assert [r.notice for r in found if r.doc_id == 4] == ["released under the mit license"]


def test_toxicity_finds_disguised_words(spark):
    # Made-up neutral words stand for toxic ones.
    rng = random.Random(1)
    rows = [(i, _words(rng, 60) + (" zorbel you grimpy zorbels" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5000, None)],
                                   "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    new = [_words(rng, 60), "", None, "a z0rbel grimpy fellow", "a zоrbel grimpy fellow"]  # the last has a Cyrillic о
    test = spark.createDataFrame([(i, t, 1) for i, t in enumerate(new)], "doc_id long, text string, score int")
    assert {r.doc_id for r in toxicity.drop_toxic(test, lexicon).collect()} == {0, 1, 2}
    assert toxicity.drop_toxic(test.limit(0), lexicon).count() == 0
    allowed = toxicity.Lexicon({" clown": 5.0}, ("clown fish",))
    assert allowed.rates(["a clown fish"])[0] == 0 < allowed.rates(["a clown"])[0]
    assert toxicity.learn_lexicon(docs, labels.limit(0)).weights == {}


def test_nothing_is_toxic_when_nothing_was_learned(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(9)] + [(9, None), (10, "")], "doc_id long, text string")
    labels = lambda toxic: spark.createDataFrame([(i, toxic(i)) for i in range(9)], "doc_id long, toxic int")
    mostly_toxic = labels(lambda i: int(i > 1))  # both classes, but no word that tells them apart
    for known in (mostly_toxic.limit(0), labels(lambda i: 0), labels(lambda i: 1), mostly_toxic):
        lexicon = toxicity.learn_lexicon(docs, known)
        assert lexicon.weights == {} and toxicity.drop_toxic(docs, lexicon).count() == 11


def test_languages(spark):
    rng = random.Random(4)
    kinds = {"aa": "ka lo mi tu ne", "bb": "schra pfolt drein zwulk"}
    make = lambda lang: " ".join("".join(rng.choices(kinds[lang].split(), k=2)) for _ in range(30))
    rows = [(i, make(lang), lang) for i in range(300) for lang in [rng.choice("ab") * 2]] + [(900, "x", None), (901, None, "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(docs)
    new = spark.createDataFrame([(0, make("aa")), (1, make("bb")), (2, None), (3, "12 !"), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r.language for r in languages.identify_languages(new, model, reject=False).collect()}
    assert got == {0: "aa", 1: "bb", 2: "und", 3: "und", 4: "und"}


def test_plans_fill_sequences():
    rng = random.Random(8)
    for lengths in ([rng.randrange(1, 1025) for _ in range(3000)], [1024] * 5, [600] * 9, [1], []):
        plan = packing.plan_sequences(Counter(lengths))
        used = Counter()
        for copies, members in plan:
            assert sum(members) <= 1024 and copies > 0
            used.update({n: copies * c for n, c in Counter(members).items()})
        assert used == Counter(lengths)
    mixed = Counter(rng.randrange(1, 600) for _ in range(5000))
    least = sum(n * c for n, c in mixed.items()) / 1024
    assert sum(copies for copies, _ in packing.plan_sequences(mixed)) <= 1.01 * least + 1


@needs_vocabulary
def test_packed_pieces_are_whole_and_gapless(docs, none, texts):
    rows = packing.pack_documents(docs, VOCABULARY, with_ids=True).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own[r.doc_id].append((r.piece, r.start, r.length, list(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in texts:
        ids = np.frombuffer(encoder(VOCABULARY).encode([t])[0], "<u4").tolist() + [packing.END_ID]
        pieces = sorted(own[i])
        assert [x for p in pieces for x in p[3]] == ids and [p[0] for p in pieces] == list(range(len(pieces)))
        assert all(p[2] == 1024 for p in pieces[1:]) and pieces[0][1] == 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack_documents(none, VOCABULARY).count() == 0


@needs_vocabulary
def test_word_encoder_equals_the_library():
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(VOCABULARY)
    rng = random.Random(6)
    texts = ["".join(rng.choices([" ", "  ", "\n", "\t", "a", "Bc", "é", ",", "'s", "12", " ", "<|endoftext|>", "²"], k=12))
             for _ in range(3000)]
    want = [np.array(e.ids, "<u4").tobytes() for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert encoder(VOCABULARY).encode(texts) == want


@needs_vocabulary
def test_words_of_letters_are_not_parted_again():
    words, parted = WordEncoder(VOCABULARY), []

    class Recorded:
        def encode(self, text, **options):
            parted.append(text)
            return words._tokenizer.encode(text, **options)

    words._words._tokenizer = words._first._tokenizer = Recorded()
    text = "Willow oak,\nelm hazel, Bär,\nElm"
    assert words.encode([text]) == encoder(VOCABULARY).encode([text])
    assert sorted(parted) == ["\n", ","]


@needs_vocabulary
def test_marks_after_words_need_no_entries_of_their_own():
    from tokenizers import Tokenizer
    whole, words, rng = Tokenizer.from_file(VOCABULARY), WordEncoder(VOCABULARY), random.Random(8)
    texts = ["".join(rng.choices([" ", " ", "\n", ".\n", "Oak", "é", ".", ",", "!", "'s", "7", "\0"], k=12))
             for _ in range(3000)]
    want = [np.array(e.ids, "<u4").tobytes() for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert words.encode(texts) == want
    words = WordEncoder(VOCABULARY)
    words.encode(["Oak elm, ash. elm. ash, elm! ash.\nElm, oak"])
    assert {word for word in words._words if word.isalpha()} == {"elm", "ash", "oak"}
    assert not any(word[:1].isalpha() and not word.isalpha() for word in words._words)


def test_shards_round_trip():
    rng = np.random.default_rng(1)
    for ids in (rng.zipf(1.3, 200_000) % 50_257, np.zeros(10), np.arange(50_257), np.zeros(0), rng.integers(0, 9, 65)):
        ids = ids.astype("<u4")
        data = token_files.encode_shard(ids)
        assert (token_files.decode_shard(data) == ids).all()
    damaged = bytearray(token_files.encode_shard(np.arange(5000, dtype="<u4") % 77))
    damaged[-3] ^= 1
    with pytest.raises(ValueError):
        token_files.decode_shard(bytes(damaged))


@needs_vocabulary
def test_token_files_round_trip(spark, docs, none, texts, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), VOCABULARY)
    got, start = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}, 0
    for i, t in texts:
        ids = encoder(VOCABULARY).encode([t])[0] + b"\0\0\0\0"
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        assert np.array(got[i].ids, "<u4").tobytes() == ids
        start += len(ids) // 4
    token_files.write_token_files(none, str(tmp_path / "none"), VOCABULARY)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_every_line_is_new_in_one_run_only(spark, docs, texts):
    runs = line_runs.LineRuns(spark, min_length=1, fan_in=3)
    for batch in range(5):  # the first three runs become one of the next level
        runs.add(docs.where(docs.doc_id % 5 == batch))
    assert [len(level) for level in runs.levels] == [2, 1]
    new = runs._read().where("not known")
    lines = {line_key for _, t in texts for x in (t or "").split("\n")
             if (line_key := re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\v\f\r")))}
    assert new.count() == new.select("line_a", "line_b").distinct().count() == len(lines)


def test_no_language_is_known_without_labels(docs, none):
    from pyspark.sql import functions as F
    for labelled in (none.withColumn("lang", F.lit("xx")), docs.withColumn("lang", F.lit(None).cast("string"))):
        model = languages.learn_languages(labelled)
        assert {r.language for r in languages.identify_languages(docs, model).collect()} == {"und"}
        assert languages.identify_languages(none, model).count() == 0
