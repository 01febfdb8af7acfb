"""Toxicity scores from a linear classifier over character n-grams.

The features of a text are the character n-grams of its words, present or not.
Each is scaled by its naive Bayes log-count ratio (how much more often toxic
texts have it than clean ones, with smoothing) before a logistic regression is
fitted. Spelling variants share n-grams with the words seen in training, and
presence keeps a long text from drowning a few telling words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import persist_cut

SIZES = (3, 4, 5)
# At most this many different labelled texts are used for fitting; beyond it, a hash of the text decides.
MAX_TRAINING_ROWS = 10_000
# N-grams kept as features: the most telling ones, at most this many.
MAX_FEATURES = 10_000
# Standard errors by which a log-count ratio must differ from zero.
MIN_EVIDENCE = 3.0
# Words whose features a task remembers, and the longest word worth remembering.
_CACHE_WORDS, _CACHE_CHARS = 400_000, 64


def ngrams(word: str) -> set[str]:
    """The character n-grams of one word, with a space for its start and end."""
    padded = f" {word} "
    return {padded[k : k + n] for n in SIZES for k in range(len(padded) - n + 1)}


class _Features:
    """The indexes of known n-grams in a text."""

    def __init__(self, index: dict[str, int]):
        self.index = index
        self.known: dict[str, tuple[int, ...]] = {}

    def of_word(self, word: str) -> tuple[int, ...]:
        found = self.known.get(word)
        if found is None:
            found = tuple(self.index[g] for g in ngrams(word) if g in self.index)
            if len(word) <= _CACHE_CHARS:
                if len(self.known) >= _CACHE_WORDS:
                    self.known.clear()
                self.known[word] = found
        return found

    def of_text(self, text: str | None) -> list[int]:
        present: set[int] = set()
        for word in set((text or "").lower().split()):
            present.update(self.of_word(word))
        return sorted(present)


@dataclass
class ToxicityModel:
    """Weights by n-gram, already multiplied by the log-count ratios, and the bias."""

    weights: dict[str, float]
    bias: float


def _counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts of this task have each n-gram."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def rows():
        grams = sorted(counts[0].keys() | counts[1].keys())
        for start in range(0, len(grams), 50_000):
            some = grams[start : start + 50_000]
            columns = [some, [counts[1][g] for g in some], [counts[0][g] for g in some]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))],
                ["ngram", "toxic", "clean"],
            )

    for part in parts:
        for text, label in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
            words = set((text or "").lower().split())
            counts[label].update(set().union(*map(ngrams, words)))
            if len(counts[0]) + len(counts[1]) > 2_000_000:
                yield from rows()
                counts[0].clear()
                counts[1].clear()
    yield from rows()


def _fit(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps, with a small ridge penalty."""
    column = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = scale[column]
    n = len(rows)
    weights, bias = np.zeros(len(scale)), 0.0
    ahead_bias, t = bias, 1.0
    # The curvature is at most a quarter of the largest eigenvalue, found by power iteration.
    ahead, size = np.ones(len(scale)), 1.0
    for _ in range(20):
        ahead = np.bincount(column, value * ((np.bincount(row, value * ahead[column], n) + 1) / n)[row], len(scale))
        size = max(1e-9, math.sqrt((ahead**2).sum()))
        ahead = ahead / size
    step = 2.0 / (1.0 + size)
    ahead = weights
    for _ in range(steps):
        z = np.bincount(row, value * ahead[column], n) + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / n
        new = ahead - step * (np.bincount(column, value * error[row], len(scale)) + 1e-5 * ahead)
        new_bias = ahead_bias - step * error.sum()
        after = (1 + math.sqrt(1 + 4 * t * t)) / 2
        ahead, ahead_bias = new + (t - 1) / after * (new - weights), new_bias + (t - 1) / after * (new_bias - bias)
        weights, bias, t = new, new_bias, after
    return weights * scale, bias


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """(text, label) of at most ``max_rows`` different labelled texts, chosen by a hash.

    ``docs`` has doc_id and text, ``labels`` doc_id and label. A doc_id with
    several labels counts as toxic if one of them says so. Only ids and hashes
    are joined with the labels; texts are read again for the chosen rows alone.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("hash"))
    known = labels.where("label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = (
        docs.select("doc_id", "hash")
        .join(known, "doc_id")
        .groupBy("hash", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .orderBy(F.xxhash64("hash", "label"), "hash", "label")
        .limit(max_rows)
    )
    chosen = F.broadcast(persist_cut(chosen, "chosen"))  # max_rows rows at most
    texts = docs.join(chosen, ["doc_id", "hash"]).dropDuplicates(["hash", "label"]).select("text", "label")
    return persist_cut(texts, "labelled")


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit the classifier to the columns ``text`` and ``label`` (1 toxic, 0 clean).

    Rows with another label are left out; a null text counts as empty. Equal
    texts with the same label count once, so that no repeated text outweighs
    the others. At most ``max_rows`` are used, chosen by a hash. With one
    label only, or none, every text gets that label's score (no rows: clean).
    """
    usable = labelled.where("label in (0, 1)").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label")
    )
    usable = usable.withColumn("hash", F.xxhash64("text"))
    different = persist_cut(usable.select("hash", "label").distinct(), "labelled-hashes")
    total = different.count()
    if total > max_rows:
        order = F.xxhash64("hash", "label")
        # About twice the rows wanted, so that few are left to sort.
        some = different.where(F.pmod(order, F.lit(1_000_000)) <= int(2_000_000 * max_rows / total))
        usable = usable.join(F.broadcast(some.orderBy(order).limit(max_rows)), ["hash", "label"], "left_semi")
    sample = persist_cut(usable.dropDuplicates(["hash", "label"]).select("text", "label"), "labelled")
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, 10.0 if toxic else -10.0)
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    features = (
        sample.mapInArrow(_counts, "ngram string, toxic long, clean long")
        .groupBy("ngram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("ngram", ratio.alias("ratio"), (1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1)).alias("variance"))
        .where(F.abs("ratio") >= MIN_EVIDENCE * F.sqrt("variance"))
        .orderBy(F.desc(F.abs("ratio") / F.sqrt("variance")), "ngram")
        .limit(MAX_FEATURES)
        .collect()
    )
    index = {r.ngram: k for k, r in enumerate(features)}

    def present(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Features(index)
        for part in parts:
            found = [known.of_text(text) for text in part.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), part.column(1)], ["found", "label"])

    rows = sample.mapInArrow(present, "found array<int>, label int").toPandas()
    weights, bias = _fit(
        [np.asarray(r, dtype=np.int64) for r in rows.found],
        rows.label.to_numpy(dtype=float),
        np.array([r.ratio for r in features]),
    )
    return ToxicityModel({r.ngram: float(w) for r, w in zip(features, weights)}, float(bias))


def _scores(texts: pa.Array, model: ToxicityModel, known: _Features, weights: np.ndarray) -> np.ndarray:
    sums = [model.bias + weights[known.of_text(t.as_py())].sum() if model.weights else model.bias for t in texts]
    return 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30)))


def _features(model: ToxicityModel) -> tuple[_Features, np.ndarray]:
    return _Features({g: k for k, g in enumerate(model.weights)}), np.array(list(model.weights.values()))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, unchanged; texts are scored where they are read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by MAX_FEATURES
    place = docs.columns.index(text_col)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = _features(shared.value)
        for part in parts:
            yield part.filter(pa.array(_scores(part.column(place), shared.value, known, weights) < limit, pa.bool_()))

    return docs.mapInArrow(batches, docs.schema)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every row, the score from 0 (clean) to 1 (toxic).

    Whole texts are scored. Null and empty texts have no features and get the
    score of the bias alone; repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by MAX_FEATURES

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = _features(shared.value)
        for part in parts:
            scores = _scores(part.column(1), shared.value, known, weights)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(batches, "doc_id long, score double")
