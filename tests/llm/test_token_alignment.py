"""Aligned tokens and corpus-wide counts against plain loops over every pair of tokens."""

import os
import random
from collections import Counter, defaultdict

import pytest

from squadlens.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_LEVEL, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
pytestmark = pytest.mark.skipif(not os.path.exists(PIECES), reason="TOKENIZER_DIR names no vocabularies")


def _made_up_texts():
    rng = random.Random(8)
    syllables = "ba ke lo mi nu ré ßo 你好 42 ,. ' 😀 <|endoftext|> <s> <0x41>".split()
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randrange(1, 5)))
    texts = [" ".join(word() for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    texts += ["".join(rng.choice(" ab\né😀T1'\t") for _ in range(rng.randrange(30))) for _ in range(60)]
    return texts + [None, "", " ", "  ", "a ", " a", "a\n \nb", "the ▁ mark", "\x00", texts[0], texts[0], "ab " * 3000]


def _by_plain_loops(texts):
    import sentencepiece
    from tokenizers import Tokenizer
    one, two = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    one.encode_special_tokens = True
    letters = token_alignment._bytes_of_letters()

    def places(ids, tokens):
        ends, at = [], 0
        for i, token in zip(ids, tokens):
            ends.append((i, at, at + len(token)))
            at += len(token)
        return ends, b"".join(tokens)

    rows, holders = [], defaultdict(set)
    for number, text in enumerate(texts):
        found = one.encode(f" {text or ''}", add_special_tokens=False)
        a, bytes_a = places(found.ids, [bytes(letters[x] for x in t) for t in found.tokens])
        ids = two.encode(text or "")
        b, bytes_b = places(ids, [bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i)
                                  else two.id_to_piece(i).replace("▁", " ").encode() for i in ids])
        if not text or not bytes_a == bytes_b == f" {text}".encode():
            a, b = [], []
        links = [(x, y) for x, start, end in a for y, low, high in b if start < high and low < end]
        groups, last = [], 0
        for cut in sorted({end for *_, end in a} & {end for *_, end in b}):
            groups.append("|".join(",".join(str(i) for i, _, end in side if last < end <= cut) for side in (a, b)))
            last = cut
        for link in links:
            holders[link].add(number)
        rows.append((len(a), len(b), links, groups))
    count = {link: len(own) for link, own in holders.items()}
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    return [(n_a, n_b, len(groups), len(links), sum(count[x] == most[x[0]] for x in links),
             sum(count[x] for x in links), ";".join(groups)) for n_a, n_b, links, groups in rows]


def test_alignment_of_made_up_texts(spark, monkeypatch):
    texts = _made_up_texts()
    want = dict(enumerate(_by_plain_loops(texts)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, chunk string")
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs.repartition(5), BYTE_LEVEL, PIECES).collect()}
    assert got == want and want[texts.index("the ▁ mark")][0] == 0
    # A few records per run and a few runs per merge take several levels, with the same result.
    monkeypatch.setattr(token_alignment, "MERGED_RUNS", 2)
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs.repartition(9), BYTE_LEVEL, PIECES).collect()}
    assert got == want


def test_rows_without_id_count_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, None)], "doc_id long, text string")
    got = token_alignment.align_tokens(docs, BYTE_LEVEL, PIECES).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.n_best, r.count_sum) for r in got) == [(0, 2, 2, 4), (0, 2, 2, 4), (3, 0, 0, 0)]
    assert token_alignment.align_tokens(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0
