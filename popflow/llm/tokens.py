"""Byte-level BPE ids and pre-tokens inside Spark tasks, equal to what the tokenizer file gives.

Texts of ordinary Latin characters take a faster way than the tokenizers library: ``re`` splits them into
the same pre-tokens, which tiktoken encodes with the file's own vocabulary when they are first seen. Any other character may fall
in different classes in different Unicode versions, so such texts go to the library itself, and so do those
that hold a special token's string.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

#: Pre-tokens of a text of ordinary characters: contractions, words, numbers and signs with the space before
#: them, and white space. Outside those characters, ``\\w`` and ``\\d`` mean more than letters and digits.
PRE_TOKEN = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: The rule of byte-level BPE in tiktoken's notation.
SPLIT_RULE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens that a Python worker remembers before it starts anew; about 150 bytes each.
REMEMBERED = 1_000_000
#: Characters outside ASCII text, Latin letters with accents and typographic quotes and dashes.
UNUSUAL = re.compile("[^\t\n\r -~¡-±´-¸º»¿-ſ–—‘’“”…]")


def default_tokenizer() -> str:
    """Path of the 50k byte-level BPE in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a file, once for each Python process, without its own threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def special_strings(path: str) -> tuple[str, ...]:
    """Strings that the tokenizer takes out of a text before it splits it."""
    return tuple(t.content for t in load_tokenizer(path).get_added_tokens_decoder().values())


def is_plain(text: str, path: str) -> bool:
    """Whether the fast way gives the same tokens as the library."""
    return not UNUSUAL.search(text) and not any(s in text for s in special_strings(path))


def byte_of_symbol() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, reversed."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def fast_encoding(path: str):
    """tiktoken's encoder over the vocabulary of a byte-level tokenizer file, where ids follow the merges."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        vocab = json.load(file)["model"]["vocab"]
    to_byte, special = byte_of_symbol(), {*special_strings(path)}
    ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT_RULE, mergeable_ranks=ranks, special_tokens={})


class PieceIds(dict):
    """Ids of each pre-token as little-endian unsigned 32-bit numbers, encoded when it is first seen."""

    def __init__(self, path: str):
        super().__init__()
        self.path, self.encoding = path, fast_encoding(path)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = array("I", self.encoding.encode_ordinary(word)).tobytes()
        return ids

    def of(self, text: str) -> bytes:
        """Ids of a text, as the library gives them without added special tokens."""
        if is_plain(text, self.path):
            return b"".join(map(self.__getitem__, PRE_TOKEN.findall(text)))
        return array("I", load_tokenizer(self.path).encode(text, add_special_tokens=False).ids).tobytes()
