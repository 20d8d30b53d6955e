"""Byte-pair encoding and decoding with a published vocabulary.

The library's own normaliser and pre-tokeniser cut a text into words. A word's
merges run on a segment tree: its leaves hold the merge rank of each pair of
neighbouring symbols, its root the lowest rank, leftmost first. A merge changes
three leaves, so a word of n symbols takes O(n log n) steps, however long.

Words repeat, so a worker keeps the result of each word it has met.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from keyflow.llm.tables import id_and_text

#: A worker remembers up to twice as many words.
MAX_REMEMBERED = 250_000

ENCODED_SCHEMA = "doc_id long, n_tokens long, ids string, decoded string"


class PairMerger:
    """Merges the symbols of a word; ``merges`` maps a pair of symbols to its rank and the merged symbol."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        self.ranks = {pair: rank for pair, (rank, _) in merges.items()}
        self.merged = [0] * len(merges)
        for rank, symbol in merges.values():
            self.merged[rank] = symbol

    def __call__(self, symbols: list[int]) -> list[int]:
        """Merge the lowest-ranked pair, leftmost first, until no pair can be merged."""
        n = len(symbols)
        if n < 2:
            return symbols
        rank, width = self.ranks.get, 1 << (n - 1).bit_length()
        nothing = width * len(self.merged)
        none = len(self.merged)
        # A leaf holds rank * width + place, so one number orders pairs by rank and then place.
        tree = [nothing] * (2 * width)
        tree[width:width + n - 1] = [rank(pair, none) * width + i for i, pair in enumerate(zip(symbols, symbols[1:]))]
        for k in range(width - 1, 0, -1):
            low, other = tree[2 * k], tree[2 * k + 1]
            tree[k] = low if low < other else other
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] < nothing:
            best, at = divmod(tree[1], width)
            gone = after[at]
            symbol = symbols[at] = self.merged[best]
            symbols[gone] = -1
            right = after[at] = after[gone]
            left = before[at]
            changed = [(width + gone, nothing)]
            if right < n:
                before[right] = at
                changed.append((width + at, rank((symbol, symbols[right]), none) * width + at))
            else:
                changed.append((width + at, nothing))
            if left >= 0:
                changed.append((width + left, rank((symbols[left], symbol), none) * width + left))
            for k, value in changed:
                while tree[k] != value:
                    tree[k] = value
                    if k == 1:
                        break
                    other = tree[k ^ 1]
                    if other < value:
                        value = other
                    k >>= 1
        return [s for s in symbols if s >= 0]


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is printable."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Remembered(dict):
    """A dict that fills itself from ``compute`` and forgets what it hasn't needed lately."""

    def __init__(self, compute, limit: int = MAX_REMEMBERED):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key: str):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value


class TextEncoder:
    """Whole texts to ids and back, with a tokenizer definition of the tokenizers library."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        ids = parts["model"]["vocab"]
        self.special = {t["content"]: str(t["id"]) for t in parts["added_tokens"]}
        self.tokens = {str(i): t for t, i in ids.items()} | {i: t for t, i in self.special.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.split_words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        suffix = parts["model"]["end_of_word_suffix"]
        self.inner = [ids[c] for c in byte_characters()]
        self.last = [ids[c + suffix] for c in byte_characters()]
        pairs = enumerate(parts["model"]["merges"])
        self.merge = PairMerger({(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in pairs})
        self.words = Remembered(self._word)
        self.runs = Remembered(self._run)

    def _word(self, word: str) -> str:
        data = word.encode()
        return " ".join(map(str, self.merge([*(self.inner[b] for b in data[:-1]), self.last[data[-1]]])))

    def encode(self, text: str) -> str:
        """The ids in decimal, joined by spaces."""
        if not any(s in text for s in self.special):
            return " ".join(self._plain(text))
        found = []
        for part in self.split_special.split(text):
            found += [self.special[part]] if part in self.special else self._plain(part)
        return " ".join(found)

    def _plain(self, text: str) -> list[str]:
        # Below U+0300 no character combines with another, and none depends on its neighbours in lower case.
        if text.isascii() or max(text) < "\u0300":
            text = text.lower()
        else:
            text = self.normalizer.normalize_str(text)
        return [ids for ids in [self.runs[run] for run in text.replace("\n", " ").split(" ")] if ids]

    def _run(self, run: str) -> str:
        return " ".join([self.words[word] for word in self.split_words(run)])

    def decode(self, ids: str) -> str:
        """The tokens joined by spaces, as the library does for a vocabulary without a decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.split(" "))) if ids else ""


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """The worker's encoder for a tokenizer definition, built once."""
    return TextEncoder(definition)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, finish=None, schema: str = ENCODED_SCHEMA,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_tokens``, the ``ids`` joined by spaces, and the text ``decoded`` from them.

    The result is that of the tokenizers library without added special tokens;
    special tokens written in a text are encoded as such. ``finish`` may turn a
    document's (ids, decoded text) into other values for ``schema``, so that
    long results need not leave the task. A null or empty text has no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = text_encoder(definition)
        names = [column.split()[0] for column in schema.split(",")]
        for batch in batches:
            ids, counts, others = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                numbers = words.encode(text.as_py())
                decoded = words.decode(numbers)
                ids.append(doc_id)
                counts.append(numbers.count(" ") + 1 if numbers else 0)
                others.append(finish(numbers, decoded) if finish else (numbers, decoded))
            columns = [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()),
                       *(pa.array(c, pa.string()) for c in zip(*others))]
            if ids:
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return id_and_text(docs, id_col, text_col).mapInArrow(encode, schema)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
