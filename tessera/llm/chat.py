"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are its
context, and only the reply is trained on. Column expressions do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A turn is written as <s>role<r>text</s>.
START, ROLE_END, END = "<s>", "<r>", "</s>"
# Control strings of this and other chat templates, which texts may not contain as such: each gets a
# backslash after its first character, and one more where it already has some.
_CONTROL = r"([<\[])(\\*)(/?(?:s|r)>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(/?(?:s|r)>|/?INST\])"


def escape(text: Column) -> Column:
    """A text without control strings; :func:`unescape` gives the original back."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def expand(conversations: DataFrame) -> DataFrame:
    """One training example for each assistant turn.

    ``conversations`` has conv_id, turn, role and text. Returns (conv_id,
    example, n_turns, text, loss_start, loss_end): the formatted turns up to
    and including the reply, and the character range of the reply. Turns that
    no reply follows make one more example without anything to train on
    (loss_start = loss_end), so every turn is in some example.

    Turns are ordered by turn, then role and text where a turn repeats. Null
    roles and texts count as empty. Rows with a null conv_id are one conversation.
    """
    turns = conversations.select(
        "conv_id",
        F.struct(
            F.col("turn").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("said"),
    )
    formatted = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id",
        F.transform("said", lambda t: t.role).alias("roles"),
        F.transform("said", lambda t: F.concat(F.lit(START), escape(t.role), F.lit(ROLE_END))).alias("heads"),
        F.transform("said", lambda t: escape(t.text)).alias("texts"),
    )
    size = F.size("roles")
    ends = F.filter(
        F.sequence(F.lit(1), size), lambda k: (F.element_at("roles", k) == "assistant") | (k == size)
    )
    examples = formatted.select("*", F.posexplode(ends).alias("example", "n_turns"))
    before = F.zip_with(
        F.slice("heads", F.lit(1), F.col("n_turns") - 1),
        F.slice("texts", F.lit(1), F.col("n_turns") - 1),
        lambda head, text: F.concat(head, text, F.lit(END)),
    )
    reply = F.element_at("texts", F.col("n_turns"))
    return examples.select(
        "conv_id",
        "example",
        "n_turns",
        F.concat(F.array_join(before, ""), F.element_at("heads", F.col("n_turns"))).alias("context"),
        reply.alias("reply"),
        (F.element_at("roles", F.col("n_turns")) == "assistant").alias("trained"),
    ).select(
        "conv_id",
        "example",
        "n_turns",
        F.concat("context", "reply", F.lit(END)).alias("text"),
        F.length("context").alias("loss_start"),
        (F.length("context") + F.when(F.col("trained"), F.length("reply")).otherwise(0)).alias("loss_end"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, parsed from their texts.

    Returns one row per conversation: conv_id, n_turns, turns_sha256 (over
    role, newline, text, newline for each turn), loss_chars and loss_sha256
    (over all trained text in order), and formatted_chars of all examples.
    """
    trained = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("text"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("example", unescape(trained).alias("said")))), lambda e: e.said),
            "",
        ).alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = F.slice(F.split("text", END), F.lit(1), F.size(F.split("text", END)) - 1)
    said = F.transform(
        turns,
        lambda t: F.concat(
            unescape(F.substring_index(F.substring(t, len(START) + 1, 2**31 - 1), ROLE_END, 1)),
            F.lit("\n"),
            unescape(F.substring_index(t, ROLE_END, -1)),
            F.lit("\n"),
        ),
    )
    return read.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
