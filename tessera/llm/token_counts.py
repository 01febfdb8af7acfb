"""Token counts under a unigram model, with one score for each shared prefix.

The best split of a word extends the best splits of its prefixes. The distinct
words of a batch are put in a trie by sorting them: sorted order visits the trie
depth first, so the scores of a prefix stay on a stack until all words that
start with it are done, and each is computed once.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
_CACHE_WORDS, _CACHE_CHARS = 500_000, 64


def vocabulary_file(folder: str | None = None) -> str:
    """The piece vocabulary in ``folder`` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def unigram_scores(path: str) -> dict[str, float]:
    """Log-probabilities of the vocabulary's pieces.

    Pieces are listed from frequent to rare, so Zipf's law gives their
    probabilities: in proportion to one over the rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(k) for k in ids if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class TokenCounter:
    """Counts the tokens of words by their most probable split."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        # A character without a piece is written as its bytes, each rarer than any piece.
        self.byte_score = min(scores.values(), default=0.0) - 1
        self.known: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Store the token counts of new words."""
        scores, longest = self.scores, self.longest
        path, best, tokens = "", [0.0], [0]
        for word in sorted(words):
            word_path = WORD_START + word
            shared = len(commonprefix((path, word_path)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word_path) + 1):
                size = len(word_path[end - 1].encode("utf-8", "replace"))
                top, count = best[end - 1] + size * self.byte_score, tokens[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = scores.get(word_path[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            path = word_path
            self.known[word] = tokens[-1]

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text."""
        if len(self.known) > _CACHE_WORDS:
            self.known.clear()
        split = [(text or "").split() for text in texts]
        self.learn(set().union(*split) - self.known.keys())
        counts = [sum(map(self.known.__getitem__, words)) for words in split]
        for word in [w for w in self.known if len(w) > _CACHE_CHARS]:
            del self.known[word]
        return counts


@cache
def _counter(path: str) -> TokenCounter:
    return TokenCounter(unigram_scores(path))


def count_tokens(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every row; null and empty texts have none.

    Words are what white space separates. Repeated rows stay repeated.
    """
    path = vocabulary or vocabulary_file()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for part in parts:
            for start in range(0, part.num_rows, 500):
                some = part.slice(start, 500)
                texts = some.column(1).to_pylist()
                words = pa.array([len((t or "").split()) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), words, pa.array(counter.count(texts), pa.int64())], ["doc_id", "n_words", "n_tokens"]
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(batches, "doc_id long, n_words long, n_tokens long")
