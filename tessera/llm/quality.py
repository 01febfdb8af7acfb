"""Line-first quality rules: clean a text line by line, then judge what is left.

Everything is a column expression, so a scan of the documents is all it takes:
no shuffle, and each text is handled where it is read.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import let

SYMBOLS = "[#*$%&|<>]"
# A line fails when over a tenth of its characters are symbols or shouted punctuation ...
NOISE = r"[#*$%&|<>{}=~^_\\]+|[!?]{2,}"
MAX_NOISE_SHARE = 0.1
# ... when it is a menu: at least two separators, with few words to each ...
MENU_SEPARATOR = "[|»›•·]"
MAX_WORDS_PER_MENU_ITEM = 4
# ... or when over a tenth of it are the usual notices around a text (without the first letter, which may be a capital).
# A long line that only mentions one is text.
MAX_NOTICE_SHARE = 0.1
BOILERPLATE = (
    "ll rights reserved",
    "ccept all cookies",
    "ookie policy",
    "rivacy policy",
    "nable JavaScript",
    "ubscribe to our",
    "lick here to",
    "kip to content",
)
# A document is rejected when its failed lines hold more than this share of its word characters.
MAX_LOST_SHARE = 0.3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _words(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), "")


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def _repeat_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text has twice or more."""

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted by hash; places then go back into text order.
        by_hash = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        again = let(
            by_hash,
            lambda s: F.filter(
                F.transform(
                    s,
                    lambda e, k: F.when(
                        (e.h == F.get(s, k - 1).h) | (e.h == F.get(s, k + 1).h), e.k
                    ),
                ),
                lambda k: k.isNotNull(),
            ),
        )
        # A repeated window adds its own words, less those that the one before it already covers.
        return F.aggregate(
            F.sort_array(again),
            F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n")),
            lambda acc, k: F.struct(k.alias("last"), (acc.n + F.least(F.lit(width), k - acc.last)).alias("n")),
            lambda acc: acc.n,
        )

    # The last places have no full window; hashed without the missing words, they equal no other.
    windows = let(
        words, lambda w: F.transform(w, lambda word, k: F.xxhash64(word, *(F.get(w, k + j) for j in range(1, width))))
    )
    some = let(
        windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0))
    )
    return F.when(F.size(words) > width, some).otherwise(F.lit(0))


def line_passes(line: Column) -> Column:
    """Whether a line survives the punctuation, navigation and boilerplate rules; blank lines do."""
    noisy = F.length(line) - _length_without(line, NOISE) > MAX_NOISE_SHARE * F.length(line)
    separators = F.length(line) - _length_without(line, MENU_SEPARATOR)
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1 - separators
    menu = (separators >= 2) & (words <= MAX_WORDS_PER_MENU_ITEM * (separators + 1))
    # Most lines have nothing to count.
    suspect = line.rlike(r"[#*$%&|<>{}=~^_\\!?»›•·]")
    notice = reduce(or_, (line.contains(phrase) for phrase in BOILERPLATE)) & (
        F.length(line) - _length_without(line, "|".join(BOILERPLATE)) > MAX_NOTICE_SHARE * F.length(line)
    )
    return ~((suspect & (noisy | menu)) | notice)


def assess(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word statistics, the cleaned text and the verdict for every document.

    Returns one row per input row: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words (long), base_failed, kept (boolean), lost_share
    (double: the share of word characters in failed lines) and clean_text.

    * Words are runs of anything but ASCII white space; word_chars counts
      their characters.
    * n_dup_lines counts lines with a word that equal an earlier line.
    * n_repeat_words counts words in three-word windows found twice or more.
    * base_failed: under 50 words, or over half of the words repeated.
    * kept: neither that nor more than ``MAX_LOST_SHARE`` lost to failed lines.

    Null and empty texts have no words and fail; a null text stays null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.split(text, "\n")
    worded = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).select(
        "doc_id", "text", _words(text).alias("words"), lines.alias("lines")
    )
    clean = F.array_join(F.filter("lines", line_passes), "\n")
    stats = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length(text) - _length_without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        let(worded, lambda w: F.size(w) - F.size(F.array_distinct(w))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.when(F.col("text").isNotNull(), clean).alias("clean_text"),
    )
    left = _length_without(F.coalesce("clean_text", F.lit("")), r"[\x20\x09-\x0D]+")
    return stats.select(
        "*",
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias(
            "base_failed"
        ),
        F.when(F.col("word_chars") > 0, 1 - left / F.col("word_chars")).otherwise(F.lit(0.0)).alias("lost_share"),
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("lost_share") <= MAX_LOST_SHARE)).alias("kept"),
        "lost_share",
        "clean_text",
    )


def clean(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their failed lines removed and the columns of ``docs``.

    A column ``n_chars`` is brought up to date with the text.
    """
    judged = assess(docs.select(F.struct(*docs.columns).alias("doc"), "text"), id_col="doc")
    # Numbered rows keep the filter above the rules; moved below, it would work them all out a second time.
    judged = judged.withColumn("row", F.monotonically_increasing_id()).where("kept")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return judged.select(
        *(new.get(name, F.col("doc_id").getField(name)).alias(name) for name in docs.columns)
    )
