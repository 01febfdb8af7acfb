"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

Cuts are drawn in code points, but texts are bytes. A rolling hash cuts every
text into chunks where its content says so, so that passages shared by many
texts fall into the same chunks. How many code points a chunk has is worked out
once and remembered by the chunk's content. Adding up the counts of a text's
chunks tells which chunk holds a cut; only that one is looked at more closely.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = ("<P>", "<S>", "<M>")
# Texts in a hundred that are transformed, and those of them whose suffix comes first.
CHANGED_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
# A chunk ends where the hash of the last 16 bytes begins with 9 zero bits: every 512 bytes on average.
_DOUBLINGS, _ZERO_BITS = (1, 2, 4, 8), 9
# Bytes hashed at a time, which is also the longest chunk.
_BLOCK = 1 << 16
# Bytes of chunks that a task remembers.
_CACHE_BYTES = 64 << 20
_GEAR = np.arange(1, 257, dtype=np.uint32) * np.uint32(0x9E3779B1)
_GEAR ^= _GEAR >> np.uint32(15)
_GEAR *= np.uint32(0x85EBCA77)


def chunks(data: bytes) -> list[bytes]:
    """``data`` cut where a rolling hash of its content says so."""
    found = []
    for start in range(0, len(data), _BLOCK):
        block = data[start : start + _BLOCK]
        rolling = _GEAR[np.frombuffer(block, np.uint8)]
        for step in _DOUBLINGS:  # each doubles the number of bytes that the hash covers
            rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
        ends = np.flatnonzero(rolling >> np.uint32(32 - _ZERO_BITS) == 0) + 1
        at = 0
        for end in (*ends.tolist(), len(block)):
            if end > at:
                found.append(block[at:end])
                at = end
    return found


class ChunkCounts:
    """Remembers for each chunk how many code points begin in it, and how many bytes before those end an earlier one."""

    def __init__(self, most_bytes: int = _CACHE_BYTES):
        self.known: dict[bytes, tuple[int, int]] = {}
        self.bytes, self.most_bytes = 0, most_bytes

    def __call__(self, chunk: bytes) -> tuple[int, int]:
        found = self.known.get(chunk)  # compares the content, not only its hash
        if found is None:
            starts = _starts(chunk)
            found = (len(starts), int(starts[0]) if len(starts) else len(chunk))
            if self.bytes > self.most_bytes:
                self.known.clear()
                self.bytes = 0
            self.known[chunk] = found
            self.bytes += len(chunk)
        return found


def _starts(chunk: bytes) -> np.ndarray:
    """Where code points begin in UTF-8 bytes."""
    return np.flatnonzero(np.frombuffer(chunk, np.uint8) & 0xC0 != 0x80)


class Cuts:
    """The code points of one text, and the bytes before any number of them."""

    def __init__(self, data: bytes, counts: ChunkCounts):
        self.parts = chunks(data)
        self.counts = [counts(part) for part in self.parts]
        self.units = list(accumulate((n for n, _ in self.counts), initial=0))
        self.places = list(accumulate(map(len, self.parts), initial=0))

    def __len__(self) -> int:
        return self.units[-1]

    def place(self, unit: int) -> int:
        """The byte at which code point ``unit`` begins; the end of the text for the one after the last."""
        if unit >= self.units[-1]:
            return self.places[-1]
        k = bisect_right(self.units, unit) - 1
        inside, (n, first) = unit - self.units[k], self.counts[k]
        plain = n + first == len(self.parts[k])  # one byte for each
        return self.places[k] + (first + inside if plain else int(_starts(self.parts[k])[inside]))


def _draws(seed: int, doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]


def transform(
    docs: DataFrame, seed: int = 1, marks: tuple[str, str, str] = MARKS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut every text into prefix, middle and suffix, and put the middle last.

    Returns one row per input row: doc_id, n (code points), form, prefix_chars,
    middle_chars (null for plain texts) and output. The form is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` (unchanged).
    Form and cuts follow from ``seed`` and doc_id alone, so repeated rows and
    new runs give the same. Null texts count as empty; empty texts and those
    that contain one of the ``marks`` stay plain. Rows without a doc_id all
    draw the same numbers.
    """
    before_prefix, before_suffix, before_middle = (mark.encode() for mark in marks)
    fields = [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string())]
    fields += [("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]

    def example(doc_id: int | None, data: bytes, counts: ChunkCounts) -> tuple:
        cuts = Cuts(data, counts)
        n, (one, other, change, order) = len(cuts), _draws(seed, doc_id)
        if not data or change % 100 >= CHANGED_PERCENT or any(mark.encode() in data for mark in marks):
            return doc_id, n, "plain", None, None, data
        first, last = sorted((one % (n + 1), other % (n + 1)))
        a, b = cuts.place(first), cuts.place(last)
        prefix, middle, suffix = before_prefix + data[:a], before_middle + data[a:b], before_suffix + data[b:]
        if order % 100 < SUFFIX_FIRST_PERCENT:
            return doc_id, n, "spm", first, last - first, suffix + prefix + middle
        return doc_id, n, "psm", first, last - first, prefix + suffix + middle

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for part in parts:
            rows = [example(doc.as_py(), text.as_py() or b"", counts) for doc, text in zip(*part.columns)]
            columns = zip(*rows) if rows else [[]] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary()).cast(t) if name == "output" else pa.array(c, t) for c, (name, t) in zip(columns, fields)],
                [name for name, _ in fields],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(
        batches, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restore(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an example was made of."""
    part = F.split(output, "|".join(map(re.escape, marks)))
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
