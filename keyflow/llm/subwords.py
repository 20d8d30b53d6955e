"""Token ids of whole texts from a byte-level vocabulary."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from keyflow.llm.bpe import byte_characters

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Beyond the Latin blocks, libraries may differ on which new characters are letters.
_beyond_latin = re.compile("[^\x00-ɏ]").search


class SubwordIds:
    """``ids(text)``: the ids that the tokenizers library gives a text, special tokens in it included."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = json.loads(definition)["model"]["vocab"]
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in self.special}
        # Merge ranks rise with the ids, so this faster encoder finds the same ids.
        self.fast = tiktoken.Encoding("texts", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

        self.size = len(vocabulary | dict.fromkeys(self.special))
        self.begins_word = np.zeros(self.size, bool)
        self.begins_word[[i for token, i in ranks.items() if token[:1] == b" "]] = True

    def word_ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of UTF-8 words with a space before each, special tokens being ordinary text, and where each word begins."""
        if not words:
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        ids = self.fast.encode_to_numpy(" " + b" ".join(words).decode())
        begins = np.flatnonzero(self.begins_word[ids])
        if len(begins) == len(words):
            return ids, begins
        # Other kinds of white space in the words may have joined the space between two.
        parts = [self.fast.encode_to_numpy(" " + word.decode()) for word in words]
        return np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])

    def ids(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special) or not text.isascii() and _beyond_latin(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return self.fast.encode_to_numpy(text).astype("<u4", copy=False)


@lru_cache(maxsize=2)
def subword_ids(definition: str) -> SubwordIds:
    """The worker's encoder for a tokenizer definition, built once."""
    return SubwordIds(definition)
