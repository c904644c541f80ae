"""Token ids of whole texts, with a bounded cache of the pieces that repeat."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

#: How this vocabulary cuts a text before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The token that marks the end of a text. Where a text holds this string, it is that token.
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256

#: White space around a space: such texts are encoded whole, because there the
#: pieces depend on what stands on both sides of the space.
UNSAFE_SPACE = re.compile(r"\s \s|\s \Z")


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The rank file of a tokenizer as text, so that it can travel to executors that
    lack the folder. ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="ascii") as f:
        return f.read()


class PieceIds(dict):
    """Ids of the pieces that follow a space, encoded when first asked for.

    Frequent pieces come early, so the first ``limit`` are kept and later ones are
    encoded each time: memory stays bounded and hits stay frequent.
    """

    MARKS = frozenset(",.;:!?")

    def __init__(self, encode, limit: int):
        super().__init__()
        self._encode, self._limit = encode, limit
        self._marks = {m: encode(m) for m in self.MARKS}

    def __missing__(self, piece: str) -> bytes:
        if piece[-1:] in self.MARKS and piece[-2:-1].isalpha():
            ids = self[piece[:-1]] + self._marks[piece[-1]]  # a mark after a letter is a piece of its own
        else:
            ids = self._encode(" " + piece)
        if len(self) < self._limit:
            self[piece] = ids
        return ids


class Encoder:
    """Byte-level BPE with one special token."""

    def __init__(self, vocabulary: str, cached_pieces: int = 400_000):
        import tiktoken

        ranks = {base64.b64decode(t): int(n) for t, n in map(str.split, vocabulary.splitlines())}
        self._bpe = tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: END_OF_TEXT_ID})
        self._pieces = PieceIds(self._whole, cached_pieces)

    def _whole(self, text: str) -> bytes:
        return array("I", self._bpe.encode(text, allowed_special="all")).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers, one after another.

        No piece reaches over a single space, so texts are cut there.
        """
        if END_OF_TEXT in text or UNSAFE_SPACE.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self._pieces.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder for each Python worker, kept from task to task."""
    return Encoder(vocabulary)
