"""Token ids of whole texts by a byte-level BPE vocabulary, with a cache of words.

The vocabulary splits a text before every single space between two words, so
the ids of a text are those of its words in a row.  Words repeat; each task
encodes the ones it has not met and looks up the rest.  Added tokens such as
an end-of-text mark have ids of their own, and the text between them is encoded
piece by piece.
"""

from __future__ import annotations

import base64
import json
import re
from functools import cache
from pathlib import Path

import numpy as np

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000


def added_tokens(path: str) -> dict[str, int]:
    """Ids of the tokens that the definition beside the rank file at ``path`` adds to the ranks."""
    added = json.loads(Path(path).with_suffix(".json").read_text("utf-8"))["added_tokens"]
    for token in added:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"added token {token['content']!r} depends on the text around it, which is not supported")
    return {token["content"]: token["id"] for token in added}


class WordIds(dict):
    """Little-endian 16-bit ids of `` word``; None for a word that touches other white space."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.added = {token: np.array([number], "<u2").tobytes() for token, number in added_tokens(path).items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.find_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})")

    def __missing__(self, word: str) -> bytes | None:
        whole = word and not word[0].isspace() and not word[-1].isspace()
        ids = self[word] = self.packed(" " + word) if whole else None
        return ids

    def packed(self, text: str) -> bytes:
        return np.array(self.encode(text), "<u2").tobytes()

    def of(self, text: str) -> bytes:
        """The ids of ``text``, two bytes each."""
        if not any(token in text for token in self.added):
            return self.between(text)
        return b"".join(self.added[part] if i % 2 else self.between(part)
                        for i, part in enumerate(self.find_added.split(text)))

    def between(self, text: str) -> bytes:
        """The ids of a ``text`` without added tokens."""
        if len(self) > CACHED_WORDS:
            self.clear()
        first, *words = text.split(" ")
        if words and (not first or first[-1].isspace()):
            return self.packed(text)
        ids = list(map(self.__getitem__, words))
        return self.packed(text) if None in ids else b"".join([self.packed(first), *ids])


@cache
def word_ids(path: str) -> WordIds:
    """One cache per worker process and vocabulary."""
    return WordIds(path)
