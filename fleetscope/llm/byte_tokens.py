"""Token ids of whole texts under a byte-level vocabulary file."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from fleetscope.llm.bpe import byte_alphabet

# How a byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Gives the ids that the vocabulary file's own library gives, several times as fast."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        byte_of = {letter: b for b, letter in enumerate(byte_alphabet())}
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes([byte_of[c] for c in token]): rank
                 for token, rank in parsed["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.definition = definition

    def ids(self, text: str) -> np.ndarray:
        """Unsigned 32-bit ids; the names of special tokens inside the text become those tokens."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space too long for the splitting pattern
            tokenizer = Tokenizer.from_str(self.definition)
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")


@lru_cache(maxsize=2)
def byte_tokenizer(definition: str) -> ByteTokenizer:
    """The tokenizer of a vocabulary file's content, kept between a worker's tasks."""
    return ByteTokenizer(definition)
