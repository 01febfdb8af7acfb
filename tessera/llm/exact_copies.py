"""Exact copies among live documents, found through an index that documents can join and leave.

The index has a cuckoo filter for each shard of the texts' SHA-256 digests. A
digest that its filter does not know is new, so most texts are never compared
with any other. Only those of known digests are, as whole texts. Filters forget
the digests of documents that leave, and one that overflows is built anew, at
twice the size, from the digests stored beside it.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import bounded_broadcast, persist_cut

# Digests for each shard of a new index.
SHARD_DIGESTS = 4_096
# Fingerprints of 16 bits for each bucket of a filter; moves before it counts as full.
_SLOTS, _MOVES = 4, 500
# Digests that a task remembers to send on repeated ones only twice.
_CACHE_DIGESTS = 1_000_000

# What a shard's task does with a row, in this order.
_LOAD, _KEEP, _REMOVE, _ADD = range(4)


class CuckooFilter:
    """A set of digests that may take an unknown one for known, but never the reverse."""

    def __init__(self, buckets: int, slots: bytes | None = None):
        """An empty filter of ``buckets`` buckets, a power of two, or one read from ``slots``."""
        self.slots = array("H", slots or bytes(2 * _SLOTS * buckets))
        self.mask = len(self.slots) // _SLOTS - 1

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "big") or 1
        bucket = int.from_bytes(digest[2:10], "big") & self.mask
        return mark, bucket, self._other(bucket, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        start = bucket * _SLOTS
        for k in range(start, start + _SLOTS):
            if self.slots[k] == old:
                self.slots[k] = new
                return True
        return False

    def __contains__(self, digest: bytes) -> bool:
        mark, one, other = self._places(digest)
        return any(mark in self.slots[b * _SLOTS : (b + 1) * _SLOTS] for b in (one, other))

    def add(self, digest: bytes) -> bool:
        """False if there is no room; the filter has then lost a digest and must be built anew."""
        mark, one, other = self._places(digest)
        if self._replace(one, 0, mark) or self._replace(other, 0, mark):
            return True
        bucket = other
        for move in range(_MOVES):
            slot = bucket * _SLOTS + move % _SLOTS
            mark, self.slots[slot] = self.slots[slot], mark
            bucket = self._other(bucket, mark)
            if self._replace(bucket, 0, mark):
                return True
        return False

    def remove(self, digest: bytes) -> None:
        """Forget a digest that was added."""
        mark, one, other = self._places(digest)
        if not self._replace(one, mark, 0):
            self._replace(other, mark, 0)


def _change_filters(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply rows (shard, step, digest, buckets, slots), in order of shard and step.

    Returns a row with the digest for each one to add that the filter knew, a
    row with the slots for each filter, and one with neither if it overflowed.
    """
    shard, known, full, out = None, None, False, []

    def closed():
        return [] if shard is None else [(shard, None, (known.mask + 1), None if full else known.slots.tobytes())]

    def batch(rows):
        kinds = (pa.int32(), pa.binary(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["shard", "digest", "buckets", "slots"])

    for part in parts:
        for new_shard, step, digest, buckets, slots in zip(*(column.to_pylist() for column in part.columns)):
            if new_shard != shard:
                out += closed()
                shard, known, full = new_shard, None, False
            if step == _LOAD:
                known = CuckooFilter(buckets, slots)
            elif full:
                continue
            elif step == _REMOVE:
                known.remove(digest)
            elif step == _ADD and digest in known:
                out.append((shard, digest, None, None))
            else:
                full = not known.add(digest)
        if out:
            yield batch(out)
            out = []
    if last := closed():
        yield batch(last)


def _combine(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digests of a task, repeated ones only twice, so that no text with many copies fills one shard."""
    seen: dict[bytes, bool] = {}
    for part in parts:
        out = []
        for digest in part.column(0).to_pylist():
            again = seen.get(digest)
            if not again:
                out.append(digest)
                seen[digest] = again is False
        if len(seen) > _CACHE_DIGESTS:
            seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["digest"])


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


@dataclass(frozen=True)
class LiveTexts:
    """An index of live documents. A change gives a new index; the tables of the old one stay as they are."""

    texts: DataFrame | None  # text: where texts are read again when they must be compared
    keys: DataFrame | None  # batch, row, doc_id, digest: one row for each live document
    filters: DataFrame  # shard, buckets, slots: one cuckoo filter for each shard
    shared: DataFrame | None  # digest: all that several live documents have, and maybe some that they had
    shards: int
    batches: int = 0

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("digest"), F.lit(self.shards)).cast("int").alias("shard")

    def _changed(self, digests: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
        """The filters after ``step`` for all ``digests``, and the digests to add that were known."""

        def steps(rows: DataFrame, step: int) -> DataFrame:
            return rows.select(
                self._shard(), F.lit(step).alias("step"), "digest",
                F.lit(None).cast("long").alias("buckets"), F.lit(None).cast("binary").alias("slots"),
            )

        loads = self.filters.select("shard", F.lit(_LOAD).alias("step"), F.lit(None).cast("binary").alias("digest"), "buckets", "slots")
        changes = steps(digests, step)
        done, found = [], []
        while True:
            rows = loads.union(changes).repartition("shard").sortWithinPartitions("shard", "step")
            out = persist_cut(rows.mapInArrow(_change_filters, "shard int, digest binary, buckets long, slots binary"), "filters")
            done.append(out.where("slots is not null").select("shard", "buckets", "slots"))
            found.append(out.where("digest is not null").select("digest"))
            full = out.where("digest is null and slots is null")
            if full.isEmpty():
                return reduce(DataFrame.union, done), persist_cut(reduce(DataFrame.union, found).distinct(), "known")
            # The stored digests of these shards go into filters twice as large, then the changes are made again.
            loads = full.select("shard", F.lit(_LOAD).alias("step"), "digest", (2 * F.col("buckets")).alias("buckets"), "slots")
            if self.keys:
                loads = loads.union(steps(self.keys.select("digest").distinct(), _KEEP).join(full.select("shard"), "shard", "left_semi"))
            changes = changes.join(full.select("shard"), "shard", "left_semi")

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LiveTexts:
        """The index with all rows of ``docs`` added; their texts must stay readable."""
        added = persist_cut(
            docs.select(
                F.lit(self.batches).alias("batch"),
                F.monotonically_increasing_id().alias("row"),
                F.col(id_col).cast("long").alias("doc_id"),
                _digest(F.col(text_col)).alias("digest"),
            ),
            "digests",
        )
        texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
        texts = self.texts.union(texts) if self.texts else texts
        keys = self.keys.union(added) if self.keys else added
        filters, known = self._changed(added.select("digest").mapInArrow(_combine, "digest binary"), _ADD)
        known = bounded_broadcast(known)
        sizes = persist_cut(keys.join(known, "digest", "left_semi").groupBy("digest").count(), "sizes")
        shared = sizes.where("count > 1").select("digest")
        # The texts behind a shared digest are compared whole; equal ones of a task meet there before they are sent on.
        different = (
            texts.withColumn("digest", _digest(F.col("text")))
            .join(bounded_broadcast(shared), "digest", "left_semi")
            .groupBy("digest", "text")
            .agg(F.lit(1).alias("one"))
            .groupBy("digest")
            .agg(F.count("one").alias("texts"))
            .where("texts > 1")
        )
        if not different.isEmpty():
            raise ValueError("different texts share a SHA-256 digest")
        shared = self.shared.union(shared).distinct() if self.shared else shared
        index = LiveTexts(texts, keys, filters, shared, self.shards, self.batches + 1)
        # Digests that only looked known are new, and join the filters after all.
        new = sizes.where("count = 1").select("digest")
        return index if new.isEmpty() else replace(index, filters=index._changed(new, _KEEP)[0])

    def remove(self, ids: DataFrame) -> LiveTexts:
        """The index without the documents whose doc_id is in ``ids``."""
        gone = self.keys.join(ids.select("doc_id"), "doc_id", "left_semi").select("digest").distinct()
        keys = persist_cut(self.keys.join(ids.select("doc_id"), "doc_id", "left_anti").select(self.keys.columns), "digests")
        forgotten = persist_cut(gone.join(keys, "digest", "left_anti"), "forgotten")
        return replace(self, keys=keys, filters=self._changed(forgotten, _REMOVE)[0])

    def copies(self) -> DataFrame:
        """For each live document the one that stays of those with its text; see :func:`find_copies`."""
        last = F.max(F.struct("doc_id", "batch", "row")).alias("last")
        groups = persist_cut(
            self.keys.join(bounded_broadcast(self.shared), "digest", "left_semi").groupBy("digest").agg(last, F.count("*").alias("size")), "groups"
        )
        alone = F.col("size").isNull()
        return self.keys.join(bounded_broadcast(groups), "digest", "left").select(
            "doc_id",
            F.when(alone, F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
            F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
            (alone | (F.col("last.batch") == F.col("batch")) & (F.col("last.row") == F.col("row"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def new_index(spark: SparkSession, documents: int, shard_digests: int = SHARD_DIGESTS) -> LiveTexts:
    """An empty index with room for about so many documents; it grows beyond that by itself."""
    shards = max(1, -(-documents // shard_digests))
    buckets = 1 << max(0, (2 * shard_digests - 1) // _SLOTS).bit_length()
    filters = spark.range(shards).select(
        F.col("id").cast("int").alias("shard"), F.lit(buckets).cast("long").alias("buckets"), F.lit(None).cast("binary").alias("slots")
    )
    return LiveTexts(None, None, filters, None, shards)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stays of those with exactly the same text.

    Returns one row per input row: doc_id, keep_id (the largest doc_id with
    that text), group_size, kept and text_sha256. Null texts count as empty.
    Exactly one row of each text is kept, also where doc_ids are repeated; a
    missing doc_id counts as smaller than any other, so keep_id is null only
    where a text has no id at all. An empty table gives no rows.
    """
    return new_index(docs.sparkSession, docs.count()).insert(docs, id_col, text_col).copies()
