"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Two fingerprints are linked when they differ in at most ``radius`` bits. Each
table of the index compares fingerprints under one bit mask. The masks come
from a linear code: every bit gets a non-zero vector of ``radius + 1`` binary
digits, and the mask of a vector v keeps the bits whose vector has an odd
product with v. Up to ``radius`` differing bits are ``radius`` equations in
``radius + 1`` unknowns, so some v other than zero clears them all: every pair
within the radius meets in at least one table, and no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.session import bounded_broadcast, number_rows, persist_cut

BITS = 64
# Fingerprints compared directly within one bucket; larger buckets are split by further masks.
BUCKET_ROWS = 16_384
# Shingles whose bits are counted at a time.
_BLOCK = 65_536


def fingerprint(text: str | None, words: int = 4) -> int:
    """The signed 64-bit SimHash of a text's word shingles.

    ASCII letters are lower-cased, words are runs of anything but ASCII white
    space. A bit is set when over half of the shingles' XXH64 values (seed 42)
    have it. A text shorter than one shingle is one shingle; a text without
    words has fingerprint 0.
    """
    import xxhash

    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[k:] for k in range(width))))
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(42)))
    rows = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(rows), _BLOCK):
        counts += np.unpackbits(rows[start : start + _BLOCK], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(rows)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row; see :func:`fingerprint`."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            prints = [fingerprint(text.as_py(), words) for text in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(batches, "doc_id long, fingerprint long")


def covering_masks(radius: int, within: int = 2**BITS - 1) -> list[int]:
    """Masks over the bits of ``within``: bits that differ in up to ``radius`` places escape one of them."""
    bits = [b for b in range(BITS) if within >> b & 1]
    codes = 2 ** (radius + 1) - 1
    return [
        sum(1 << b for k, b in enumerate(bits) if ((k % codes + 1) & v).bit_count() % 2)
        for v in range(1, codes + 1)
    ]


def _signed(value: int) -> int:
    return value - 2**BITS if value >= 2 ** (BITS - 1) else value


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what lies within ``radius`` bits, at most one for each value.

    Walks from value to value; each step is compared only with values not yet
    reached, so a dense cluster costs little and never yields all its pairs.
    """
    links = []
    rest = values
    while len(rest):
        todo, rest = [rest[:1]], rest[1:]
        while todo and len(rest):
            block = todo.pop()
            for value in block:
                # Of a signed number, bitwise_count would take the absolute value.
                near = np.bitwise_count((rest ^ value).view(np.uint64)) <= radius
                if near.any():
                    found = rest[near]
                    links.append((np.full(len(found), value), found))
                    todo.append(found)
                    rest = rest[~near]
                    if not len(rest):
                        break
    return links


def _bucket_links(radius: int, bucket_rows: int):
    """Turns (mask, kept, fingerprint) rows, sorted, into links and the rows of buckets that are too large."""

    def rows_out(a, b, mask):
        n = len(a)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(a, pa.int64()),
                pa.array(b, pa.int64()) if b is not None else pa.nulls(n, pa.int64()),
                pa.array(np.full(n, mask), pa.int64()) if mask is not None else pa.nulls(n, pa.int64()),
            ],
            ["a", "b", "mask"],
        )

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, size = None, [], 0  # the bucket that may go on in the next batch

        def closed():
            if 1 < size <= bucket_rows:
                for a, b in spanning_links(np.concatenate(held), radius):
                    yield rows_out(a, b, None)

        for part in parts:
            if not part.num_rows:
                continue
            masks, kept, prints = (part.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            edges = np.flatnonzero((masks[1:] != masks[:-1]) | (kept[1:] != kept[:-1])) + 1
            starts = np.concatenate(([0], edges))
            ends = np.concatenate((edges, [len(masks)]))
            # Buckets of one row that are complete within the batch have no links.
            wanted = (ends - starts > 1) | (starts == 0) | (ends == len(masks))
            for start, end in zip(starts[wanted], ends[wanted]):
                if (masks[start], kept[start]) != key:
                    yield from closed()
                    key, held, size = (masks[start], kept[start]), [], 0
                held.append(prints[start:end])
                size += end - start
                if size > bucket_rows:
                    for block in held:
                        yield rows_out(block, None, key[0])
                    held = []
        yield from closed()

    return batches


def hamming_links(prints: DataFrame, radius: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has one column ``fingerprint`` without repeats. The links join
    the same fingerprints as all pairs would, without listing all pairs. A
    bucket of more than ``bucket_rows`` fingerprints is dealt out again under
    masks that cover its remaining bits; each level keeps half of those, so
    after a few levels a bucket cannot be too large.
    """
    spark = prints.sparkSession
    level = {0: covering_masks(radius)}
    rows = prints.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    links = None
    while True:
        finer = spark.createDataFrame(
            [(_signed(mask), [_signed(mask | m) for m in masks]) for mask, masks in level.items()],
            "mask long, finer array<long>",
        )
        keyed = (
            rows.join(F.broadcast(finer), "mask")
            .select("fingerprint", F.explode("finer").alias("mask"))
            .select("mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("kept"), "fingerprint")
        )
        found = persist_cut(
            keyed.repartition("mask", "kept")
            .sortWithinPartitions("mask", "kept")
            .mapInArrow(_bucket_links(radius, bucket_rows), "a long, b long, mask long"),
            "buckets",
        )
        new = found.where("b is not null").select("a", "b")
        links = new if links is None else links.union(new)
        rows = found.where("mask is not null").select("mask", F.col("a").alias("fingerprint"))
        over = [r.mask for r in rows.select("mask").distinct().collect()]  # masks of this level at most
        if not over:
            return links.distinct()
        level = {m % 2**BITS: covering_masks(radius, ~m % 2**BITS) for m in over}


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, radius: int = 4
) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: (doc_id, fingerprint, component_id), the
    fingerprint as 16 hexadecimal digits and the component as the smallest
    doc_id reachable, the row's own included. Null and empty texts have
    fingerprint zero and are linked like any other; repeated rows stay
    repeated; a null doc_id gets the smallest id of its group (null if the
    group has none). An empty table gives no rows.
    """
    prints = persist_cut(fingerprints(docs, id_col, text_col, words), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(hamming_links(first.select("fingerprint"), radius))
    rooted = first.join(roots, first.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4, stored: bool = False) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays.

    Of several rows with that doc_id one stays, and of a group without any
    doc_id one row. Rows that are no near copies all stay, whatever their ids.
    The columns are those of ``docs``. See :func:`number_rows` for ``stored``.
    """
    rows = number_rows(docs, stored)
    texts = rows.select("row", F.col("content.text").alias("text"))
    groups = near_duplicates(texts, id_col="row", words=words, radius=radius).select(F.col("doc_id").alias("row"), "component_id")
    groups = persist_cut(groups.join(rows.select("row", "content.doc_id"), "row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row")
    gone = persist_cut(groups.join(kept, "row", "left_anti").select("row"), "copies")
    # Fewer rows go than stay, so the texts are compared with those that go.
    return rows.join(bounded_broadcast(gone), "row", "left_anti").select("content.*")
