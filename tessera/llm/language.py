"""Language identification by compression.

A text compresses best with a dictionary in its own language. Each language
gets a raw-content zstandard dictionary cut from labelled texts; a text is
encoded with each of them and the smallest result names its language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Labelled texts used for each language, and the bytes taken from each and in all.
TEXTS_PER_LANGUAGE = 400
BYTES_PER_TEXT = 500
DICTIONARY_BYTES = 110_000
# Long texts are encoded in pieces, so that the dictionary counts all the way through.
PIECE_CHARS = 4_000
LEVEL = 6
# An answer is trusted when the runner-up needs at least this share more bytes.
MIN_MARGIN = 0.02

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _plain(text: str | None) -> str:
    """Lower-case letters with single spaces between words; empty if there is no letter."""
    plain = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return plain if any(map(str.isalpha, plain)) else ""  # numerals such as a half are no letters


def learn(labelled: DataFrame, texts: int = TEXTS_PER_LANGUAGE) -> dict[str, bytes]:
    """Dictionaries by language from the columns ``text`` and ``lang``.

    Up to ``texts`` different texts for each language are used, those with the
    least hashes. Rows without text or language are left out. Languages come in
    order of their number of rows, then by name, which decides ties.
    """
    usable = labelled.where("lang is not null and text is not null").withColumn("chance", F.xxhash64("text"))
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct("chance").alias("different"))
    sizes = sizes.orderBy(F.desc("n"), "lang").collect()  # one row for each language
    totals = [r.lang for r in sizes]
    # Four times as many hashes as needed lie below this bound, so only they are ranked, however many texts there are.
    bounds = {r.lang: min(2**63 - 1, 2**66 * texts // r.different - 2**63) for r in sizes}
    bound = F.try_element_at(F.create_map(*(F.lit(x) for pair in (bounds or {"": 0}).items() for x in pair)), F.col("lang"))
    middle = F.expr(f"substring(text, greatest(1, length(text) div 2 - {BYTES_PER_TEXT // 2}), {BYTES_PER_TEXT})")
    first = Window.partitionBy("lang").orderBy("chance", "piece")
    rows = (
        usable.where(F.col("chance") <= bound)
        .select("lang", "chance", middle.alias("piece"))
        .distinct()
        .withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") <= texts)
        .orderBy("lang", "rank")
        .collect()
    )
    pieces: dict[str, list[str]] = {lang: [] for lang in totals}
    for row in rows:
        pieces[row.lang].append(_plain(row.piece))
    return {lang: " ".join(p).encode()[-DICTIONARY_BYTES:] or b" " for lang, p in pieces.items()}


class Identifier:
    """Names the language of one text at a time."""

    def __init__(self, dictionaries: dict[str, bytes]):
        import zstandard as zstd

        self.encoders = {}
        for lang, content in dictionaries.items():
            words = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            self.encoders[lang] = zstd.ZstdCompressor(
                dict_data=words, write_checksum=False, write_content_size=False, write_dict_id=False
            )

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The language and the margin: how much smaller it is than the runner-up, from 0 to 1."""
        plain = _plain(text)
        if not plain or not self.encoders:
            return UNDETERMINED, 0.0
        pieces = [plain[k : k + PIECE_CHARS].encode() for k in range(0, len(plain), PIECE_CHARS)]
        sizes = sorted(
            (sum(len(encoder.compress(piece)) for piece in pieces), order, lang)
            for order, (lang, encoder) in enumerate(self.encoders.items())
        )
        margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][2], margin


def identify(
    docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, lang, margin, accepted) of every row.

    ``lang`` is the language whose dictionary encodes the whole text smallest;
    ``accepted`` is false where the runner-up comes within ``MIN_MARGIN``. A
    text that is null or has no letter is ``und`` and not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)  # DICTIONARY_BYTES for each language

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = _identifier(shared)
        for part in parts:
            found = [name(text.as_py()) for text in part.column(1)]
            langs, margins = [f[0] for f in found], [f[1] for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(langs, pa.string()),
                    pa.array(margins, pa.float64()),
                    pa.array([lang != UNDETERMINED and m >= MIN_MARGIN for lang, m in found], pa.bool_()),
                ],
                ["doc_id", "lang", "margin", "accepted"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(batches, "doc_id long, lang string, margin double, accepted boolean")


@cache
def _identifier(shared) -> Identifier:
    return Identifier(shared.value)
