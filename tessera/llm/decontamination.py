"""Benchmark decontamination that also finds questions asked again with other values.

Texts become templates: numbers, units and names turn into typed placeholders,
so "Ann walks 3 km" and "Ben walks 7 miles" read the same. Windows of template
words are joined by hash. A benchmark item is contained in a document when most
of its windows occur there side by side, and when the placeholders were filled
consistently: what the item says twice, the document says twice too.

Capitals tell names only where other words have none. Passages written in
capitals, like headlines, are therefore compared word by word without case.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from operator import lt, ne

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.columns import let
from tessera.session import bounded_broadcast, number_rows, persist_cut

WINDOW_WORDS = 5
MIN_CONTAINED = 0.8
# Words that a copy may have more or fewer than the item before its parts no longer count as side by side.
MAX_SHIFT = 3
# Words of a window that must not be placeholders; names and numbers alone say nothing.
MIN_LITERALS = 2
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "g", "kg", "gram", "grams", "ton", "tons", "ounce", "ounces", "pound", "pounds",
    "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
    "month", "months", "year", "years", "dollar", "dollars", "euro", "euros", "cent", "cents", "percent",
)
# Numbers, names (runs of capitalised words) and other words.
_TOKEN = regex.compile(r"[0-9]+(?:[.,][0-9]+)*|\p{Lu}\p{L}*(?: \p{Lu}\p{L}*)*|\p{L}+")
_NUMBER, _NAME, _UNIT = "#number", "#name", "#unit"
_UNIT_WORDS = frozenset(UNITS)
# Bits of the table that tells which windows no item has; it takes 2 MB for any number of items.
_FILTER_BITS = 1 << 24
# Words remembered by a task, and windows passed on at once.
_KNOWN_WORDS, _BATCH_WINDOWS = 500_000, 20_000
_WINDOW = "caseless boolean, capitals boolean, place long, hash long, said array<string>"


class _Words(dict):
    """The template of each word as a number: a hash, whose last bit tells literal words."""

    def __init__(self, caseless: bool):
        self.caseless = caseless

    def __missing__(self, word: str) -> int:
        said = word.lower() if self.caseless else _said(word)
        number = said[0] in "0123456789"
        template = _NUMBER if number else _NAME if said[0].isupper() else _UNIT if said in _UNIT_WORDS else said
        code = xxhash.xxh3_64_intdigest(template, seed=self.caseless) & ~1 | (not template.startswith("#"))
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = code
        return code


def _said(token: str) -> str:
    return token if token[0].isupper() else token.lower()


def _in_capitals(words: list[str], count: int) -> np.ndarray:
    """For each of ``count`` windows, whether most words around it have a capital; numbers do not count."""
    lower = " ".join(words).lower().split(" ")
    capital = np.fromiter(map(ne, words, lower), np.int64, len(words))
    number = np.fromiter(map(lt, words, repeat(":")), np.int64, len(words))
    sums = np.concatenate([[0], np.cumsum(2 * capital + number - 1)])
    start = np.maximum(np.arange(count) - WINDOW_WORDS, 0)
    return sums[np.minimum(start + 3 * WINDOW_WORDS, len(words))] > sums[start]


def _text_windows(tokens: list[str], words: _Words, everywhere: bool, item_hashes: np.ndarray | None) -> Iterator[tuple]:
    """(caseless, capitals, place, hash, said) of one set of windows of a text."""
    if words.caseless:
        tokens = " ".join(tokens).split(" ")  # names fall into their words
    count = len(tokens) - WINDOW_WORDS + 1
    if count < 1:
        return
    capitals = _in_capitals(tokens, count) if words.caseless else np.zeros(count, bool)
    if words.caseless and not everywhere and not capitals.any():
        return
    codes = np.fromiter(map(words.__getitem__, tokens), np.uint64, len(tokens))
    hashes, literals = np.zeros(count, np.uint64), np.zeros(count, np.uint64)
    for k in range(WINDOW_WORDS):
        word = codes[k : k + count]
        hashes = (hashes ^ (word >> np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
        literals += word & np.uint64(1)
    wanted = literals >= MIN_LITERALS
    if words.caseless and not everywhere:
        wanted &= capitals
    if item_hashes is not None:
        bit = hashes & np.uint64(_FILTER_BITS - 1)
        wanted &= (item_hashes[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    signed, say = hashes.view(np.int64), str.lower if words.caseless else _said
    for k in np.flatnonzero(wanted).tolist():
        yield words.caseless, bool(capitals[k]), k, int(signed[k]), [say(t) for t in tokens[k : k + WINDOW_WORDS]]


def _windows(rows: DataFrame, key: str, everywhere: bool = True, item_hashes: np.ndarray | None = None) -> DataFrame:
    """(key, caseless, capitals, place, hash, said) for every window with enough literal words.

    Each text has two sets of windows: with placeholders for names, and
    caseless ones of single words, which tell whether they lie in capitals.
    Unless ``everywhere``, caseless windows are made only of passages in capitals.
    ``item_hashes`` (see :func:`_hash_filter`) leaves out most windows that no item has.
    """
    schema = rows.select(key, *(F.lit(None).cast(t).alias(n) for n, t in (c.split(" ") for c in _WINDOW.split(", ")))).schema

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _Words(caseless=False), _Words(caseless=True)
        for batch in batches:
            keys, texts = batch.columns
            places, found = [], []

            def table() -> pa.RecordBatch:
                kinds = pa.bool_(), pa.bool_(), pa.int64(), pa.int64(), pa.list_(pa.string())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)]
                return pa.RecordBatch.from_arrays([keys.take(pa.array(places)), *columns], schema.names)

            for at, text in enumerate(texts):
                tokens = _TOKEN.findall(text.as_py() or "")
                for words in both:
                    for window in _text_windows(tokens, words, everywhere, item_hashes):
                        places.append(at)
                        found.append(window)
                        if len(found) == _BATCH_WINDOWS:
                            yield table()
                            places, found = [], []
            if found:
                yield table()

    return rows.select(key, "text").mapInArrow(task, schema)


def _hash_filter(items: DataFrame) -> np.ndarray:
    """A bit for each remainder of a hash, set if an item has a window with it. Its size does not depend on the items."""
    bit = F.col("hash").bitwiseAND(_FILTER_BITS - 1)
    words = items.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(hash & 63 as int)))").alias("bits"))
    table = np.zeros(_FILTER_BITS // 64, np.int64)
    for word, bits in words.toLocalIterator():
        table[word] = bits
    return table.view(np.uint64)


def _join_runs(runs: Column) -> Column:
    """The windows of all runs; of those at the same place of the item, the one of the first run."""

    def more(found: Column, run: Column) -> Column:
        places = F.transform(found, lambda w: w["item_place"])
        return let(places, lambda p: F.concat(found, F.filter(run["found"], lambda w: ~F.array_contains(p, w["item_place"]))))

    return F.aggregate(F.slice(runs, 2, 2 * MAX_SHIFT), runs[0]["found"], more)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents contain which benchmark items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns
    distinct rows (doc_id, item_id, contained, verbatim): the share of the
    item's template windows found side by side in the document, give or take
    ``MAX_SHIFT`` words put in or left out between them, and whether
    they have the item's own values too (in any case, if either is in capitals). Null, empty and very short texts have
    no window and never match. Documents and items without an id are reported under a null one, and
    of several items with the same id the one most contained counts.
    """
    # Items are told apart by number, as ids may be missing or repeated.
    asked_for = benchmark.select("item_id", "text").distinct().select(F.monotonically_increasing_id().alias("item"), "item_id", "text")
    asked_for = persist_cut(asked_for, "items")
    items = persist_cut(_windows(asked_for.select("item", "text"), "item"), "benchmark")
    # Rows are told apart by number, as ids may be missing or repeated.
    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), "doc_id").alias("doc"), "text")
    sizes = items.groupBy("item", "caseless").agg(F.count("*").alias("windows"), F.max("place").alias("last"))

    # A name at either end of an item may run on into the text around it, so the ends are not compared.
    def inner(word: Column, k: Column) -> Column:
        first = (F.col("place") == 0) & (k == 0)
        last = (F.col("place") == F.col("last")) & (k == WINDOW_WORDS - 1)
        return F.when(~(first | last), word)

    asked = items.join(sizes, ["item", "caseless"]).select(
        "item",
        "windows",
        "hash",
        F.col("capitals").alias("item_capitals"),
        F.col("place").alias("item_place"),
        F.transform("said", inner).alias("item_said"),
    )
    everywhere = not items.where("capitals").isEmpty()
    met = _windows(rows, "doc", everywhere, _hash_filter(items)).join(bounded_broadcast(asked), "hash").where("not caseless or capitals or item_capitals")
    # Windows that match side by side have the same distance between their places in both texts.
    pair = ["doc", "item", "caseless", "windows"]
    runs = (
        met.repartition(*pair)
        .groupBy(*pair, (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set(F.struct("item_place", "item_said", "said")).alias("found"))
        .withColumn("most", F.sum(F.size("found")).over(Window.partitionBy(*pair)))
        .where(F.col("most") >= MIN_CONTAINED * F.col("windows"))
    )
    # A word put in or left out moves the rest of a copy, so each run is also joined with those shifted a little.
    near = F.explode(F.sequence(F.col("shift") - MAX_SHIFT, F.col("shift") + MAX_SHIFT))
    joined = (
        runs.select(*pair, "shift", "found", near.alias("centre"))
        .groupBy(*pair, "centre")
        .agg(F.sort_array(F.collect_list(F.struct(F.abs(F.col("shift") - F.col("centre")).alias("off"), "shift", "found"))).alias("runs"))
        .where("runs[0].off = 0")
        .select(*pair, F.explode(F.array(F.col("runs")[0]["found"], _join_runs(F.col("runs")))).alias("found"))
        .where(F.size("found") >= MIN_CONTAINED * F.col("windows"))
    )
    filled = F.array_distinct(F.transform("found", lambda w: F.arrays_zip(w["item_said"].alias("item_said"), w["said"].alias("said"))))
    copies = joined.select(*pair, F.size("found").alias("found"), F.array_distinct(F.flatten(filled)).alias("filled"))
    copies = copies.withColumn("filled", F.filter("filled", lambda pair: pair["item_said"].isNotNull()))
    values = F.array_distinct(F.transform("filled", lambda pair: pair["item_said"]))
    return (
        copies.where(F.size("filled") == F.size(values))
        .join(bounded_broadcast(asked_for.select("item", "item_id")), "item")
        .groupBy("doc.doc_id", "item_id")
        .agg(
            F.max(F.col("found") / F.col("windows")).alias("contained"),
            F.max(F.forall("filled", lambda pair: pair["item_said"] == pair["said"])).alias("verbatim"),
        )
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, stored: bool = False) -> DataFrame:
    """The documents that contain no benchmark item, with the columns of ``docs``. See :func:`number_rows` for ``stored``."""
    rows = number_rows(docs, stored)
    texts = rows.select(F.col("row").alias("doc_id"), F.col("content.text").alias("text"))
    leaks = persist_cut(find_leaks(texts, benchmark).select(F.col("doc_id").alias("row")).distinct(), "leaks")
    return rows.join(bounded_broadcast(leaks), "row", "left_anti").select("content.*")
