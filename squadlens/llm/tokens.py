"""Token ids of texts with a public vocabulary, for use inside Spark tasks."""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Iterable
from functools import lru_cache

END_OF_TEXT = 0
CACHED_WORDS = 1_000_000
#: A space between other white space: there the vocabulary's pattern does not part words.
RUN_OF_SPACE = re.compile(r" (?<=\s )(?:\s|\Z)")
#: Letters, then marks: the pattern always parts these, so that "word," needs no own entry.
_WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: The same inside a text: a mark between a letter and a space, a line's end between letters.
_MARK = re.compile(r"[,.:;!?](?= )(?<=[A-Za-zÀ-ÖØ-öø-ÿ].)")
_END_OF_LINE = re.compile(r"\.\n(?=[A-Za-zÀ-ÖØ-öø-ÿ])(?<=[A-Za-zÀ-ÖØ-öø-ÿ]\.\n)")
_JOINED = "\0"
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: A byte-level vocabulary writes printable bytes as themselves and the others, in order, as
#: the characters from 256 on.
_LETTER_OF_BYTE = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _Words(dict):
    """The ids of words that all follow ``lead``; a new word is encoded when first asked for.

    A word of letters needs no parting, so it goes straight to the vocabulary's model. Others
    are put together from known parts where the pattern surely parts them. ``_JOINED`` before a
    word says that nothing leads it.
    """

    def __init__(self, tokenizer, lead: str, bare: _Words | None = None):
        super().__init__()
        self._tokenizer, self._model, self._lead = tokenizer, tokenizer.model, lead
        self._letters_of_lead = lead.translate(_LETTER_OF_BYTE)
        self._bare = self if bare is None else bare

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = packed([token.id for token in self._model.tokenize(self._letters_of_lead + word)])
        elif word[:1] == _JOINED:
            ids = self._bare[word[1:]]
        elif (found := _WORD_AND_MARKS.fullmatch(word)) and found[2]:
            ids = self[found[1]] + self._bare[found[2]]
        elif found:
            letters = word.encode("utf-8").decode("latin-1").translate(_LETTER_OF_BYTE)
            ids = packed([token.id for token in self._model.tokenize(self._letters_of_lead + letters)])
        elif "\n" in word and (lines := word.split("\n")) == word.split():
            ids = self[lines[0]] + b"".join([self._bare["\n"] + self._bare[line] for line in lines[1:]])
        else:
            ids = packed(self._tokenizer.encode(self._lead + word, add_special_tokens=False).ids)
        self[word] = ids
        return ids


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    A byte-level vocabulary never joins a word with the space-led word after it, so the
    ids of a text are those of its words in a row. Ids come as the bytes of little-endian
    unsigned 32-bit numbers. Texts with runs of white space, or with the string of a special
    token (which becomes that token), are encoded as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._whole = [_JOINED, *(token.content for token in self._tokenizer.get_added_tokens_decoder().values())]
        self._first = _Words(self._tokenizer, "")
        self._words = _Words(self._tokenizer, " ", self._first)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; none for a missing or empty one."""
        if len(self._words) + len(self._first) > CACHED_WORDS:
            self._words.clear()
            self._first.clear()
        out = []
        for text in texts:
            text = text or ""
            if RUN_OF_SPACE.search(text) or any(s in text for s in self._whole):
                out.append(packed(self._tokenizer.encode(text, add_special_tokens=False).ids))
            else:
                text = _END_OF_LINE.sub(f" {_JOINED}.\n {_JOINED}", _MARK.sub(rf" {_JOINED}\g<0>", text))
                first, *words = text.split(" ")
                out.append(self._first[first] + b"".join(map(self._words.__getitem__, words)))
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder for a vocabulary file, kept between the tasks of one worker."""
    return WordEncoder(path)
