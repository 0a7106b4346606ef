"""Byte-pair encoding by dynamic programming over prefixes.

For every prefix of a word exactly one vocabulary token can come last in its
encoding: the one that is compatible with the last token of what remains before
it. An automaton over the vocabulary yields the tokens that end at each place,
so one pass stores the last token of every prefix, and following them back from
the end gives the ids that merging by rank would give.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEPT = 200_000
ROWS_AT_ONCE = 500
END_OF_WORD = "</w>"
_LAST = 0x400  # marks a word's last character
_RUNS, _SEPARATORS = regex.compile(r"\S+"), regex.compile("[\x1c-\x1f]")


@cache
def _bytes_of_chars() -> dict[int, int]:
    """The byte that each character of the vocabulary stands for. Bytes without a
    printable character of their own have the next one from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in own)
    return {b: b for b in own} | dict(enumerate(others, 256))


def _symbols(token: str) -> str:
    """A vocabulary entry with one character per byte, the last of a word marked."""
    plain = token.removesuffix(END_OF_WORD).translate(_bytes_of_chars())
    return _ended(plain) if token.endswith(END_OF_WORD) else plain


def _ended(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) | _LAST)


class _Recent:
    """Results of a function for its latest arguments. When ``KEPT`` new ones have
    come, the generation before them is forgotten."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make, self.new, self.old = make, {}, {}

    def __call__(self, key: str) -> bytes:
        value = self.new.get(key)
        if value is None:
            if len(self.new) >= KEPT:
                self.new, self.old = {}, self.new
            value = self.old.get(key)
            self.new[key] = value = self.make(key) if value is None else value
        return value


class WordBpe:
    """Encoder and decoder of a ``tokenizers`` file whose BPE marks word ends,
    lower-cases its input and drops white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.texts = {i: token for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts |= {i: token for token, i in self.special.items()}
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.ids = {_symbols(token): i for token, i in vocabulary.items()}
        self.ranks = {(_symbols(a), _symbols(b)): rank for rank, (a, b) in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in self.ranks}
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.word_ids, self.run_ids = _Recent(self._encode_word), _Recent(self._encode_run)
        self.edge, self.compatible = cache(self._edge), cache(self._compatible)

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The pieces that stood at one edge of a token while it was merged, with
        the rank of the merge that used each up."""
        edge = [(token, float("inf"))]
        while (parts := self.parts.get(token)) is not None:
            token = parts[side]
            edge.append((token, self.ranks[parts]))
        return edge

    def _compatible(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart: no merge across their border comes
        before the merges that use its pieces up. Of equal ranks the left one
        goes first."""
        for a, a_used in self.edge(left, 1):
            for b, b_used in self.edge(right, 0):
                rank = self.ranks.get((a, b))
                if rank is not None and rank < a_used and rank <= b_used:
                    return False
        return True

    def _encode_word(self, word: str) -> bytes:
        symbols = _ended(word.encode().decode("latin-1"))
        last: list[str | None] = [None] * len(symbols)
        compatible = self.compatible
        for end, token in self.automaton.iter(symbols):
            if last[end] is None:
                before = end - len(token)
                if before < 0 or compatible(last[before], token):
                    last[end] = token
        ids, end = [], len(symbols) - 1
        while end >= 0:
            token = last[end]
            ids.append(self.ids[token])
            end -= len(token)
        ids.reverse()
        return array("i", ids).tobytes()

    def _encode_run(self, run: str) -> bytes:
        """The ids of characters without white space among them."""
        return b"".join(map(self.word_ids, self.words.findall(run)))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; strings of special tokens become theirs."""
        out = []
        for at, piece in enumerate(self.specials.split(text)):
            if at % 2:
                out.append(np.int32(self.special[piece]).tobytes())
                continue
            # Characters are lower-cased one by one, without the final sigma.
            plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            # str.split() would also drop the four separators that are no white space here.
            runs = _RUNS.findall(plain) if _SEPARATORS.search(plain) else plain.split()
            get, ids = self.run_ids.new.get, self.run_ids
            out += [get(run) or ids(run) for run in runs]
        return np.frombuffer(b"".join(out), "int32")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens as the vocabulary writes them, joined by blanks: this kind
        of file names no decoder that would join them to words."""
        texts = self.texts
        return " ".join([texts[i] for i in ids.tolist()])

    def words_from(self, ids: np.ndarray) -> str:
        """Readable text: tokens joined to words, with a blank after each."""
        texts = (self.texts[i] + " " * (i in self.special.values()) for i in ids.tolist())
        text = "".join(texts).replace(END_OF_WORD, " ").translate(_bytes_of_chars())
        return text.encode("latin-1").decode(errors="replace")


@cache
def _loaded(path: str) -> WordBpe:
    return WordBpe(path)


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Batches cut small: token ids and decoded text take several times the room of
    the input."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.iloc[start : start + ROWS_AT_ONCE]


def encoder(path: str) -> Callable[[Column], Column]:
    """A function from a text column to its token ids. Null counts as empty."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _loaded(path)
        for texts in _parts(batches):
            yield pd.Series([bpe.encode(text or "") for text in texts], dtype=object)

    return encode


def round_trip(path: str) -> Callable[[Column], Column]:
    """A function from a text column to a struct of its token ``ids`` and the text
    ``decoded`` from them. Null counts as empty."""

    @F.pandas_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = _loaded(path)
        for texts in _parts(batches):
            ids = [bpe.encode(text or "") for text in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [bpe.decode(i) for i in ids]})

    return encode_and_decode


def token_report(docs: DataFrame, path: str) -> DataFrame:
    """Per document the number of its tokens and digests of ids and decoded text."""
    coded = docs.select("doc_id", round_trip(path)("text").alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
