"""Token ids of whole texts from a public byte-level BPE vocabulary."""

from __future__ import annotations

import os
import re
from base64 import b64decode

import numpy as np

# How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space with white space on both sides joins it; elsewhere every space starts a new piece.
_WHITE_RUN = re.compile(r"\s (?:\s|\Z)")
# The vocabulary's only special token. Texts that spell it out get its id, and are encoded apart on either side.
SPECIAL_TOKEN, SPECIAL_ID = "<|endoftext|>", 50256
_CACHE_PIECES, _CACHE_CHARS = 500_000, 64


def vocabulary_file(folder: str | None = None) -> str:
    """The rank file of the 50k byte-level vocabulary in ``folder`` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class TokenIds:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering the ids of words."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known = _Pieces(self.encode)

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        special = np.array([SPECIAL_ID], dtype="<u4").tobytes()
        return special.join(map(self._plain, text.split(SPECIAL_TOKEN)))

    def _plain(self, text: str) -> bytes:
        if _WHITE_RUN.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        if len(self.known) > _CACHE_PIECES:
            self.known.clear()
        return self.encode(first) + b"".join(map(self.known.__getitem__, rest))


class _Pieces(dict):
    """Ids by what follows a space."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(" " + piece)
        if len(piece) <= _CACHE_CHARS:
            self[piece] = ids
        return ids
