"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import persist_cut


def _state(pairs: DataFrame) -> tuple:
    """A fingerprint of the whole pair table, equal when nothing changed."""
    return tuple(pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; direction, repeated
    links and self-links do not matter. Returns (node, root) for every node
    that is linked to another one and is not itself the root.

    Each round hangs a node's larger neighbours on its smallest neighbour, then
    does the same for the smaller ones, so the number of links never grows and
    long chains halve. Rounds are written tables: a lost executor recomputes
    one round at most.
    """
    pairs = persist_cut(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    before = _state(pairs)
    while True:
        both = pairs.union(pairs.select("root", "node")).toDF("centre", "other")
        least = both.groupBy("centre").agg(F.least(F.min("other"), F.col("centre")).alias("least"))
        larger = (
            both.join(least, "centre")
            .where("other > centre")
            .select(F.col("other").alias("centre"), F.col("least").alias("other"))
            .distinct()
        )
        least = larger.groupBy("centre").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "centre").select(
            F.explode(F.array("other", "centre")).alias("node"), F.col("least").alias("root")
        )
        pairs = persist_cut(
            smaller.where("node != root").distinct(),
            "links",
        )
        after = _state(pairs)
        if after == before:
            return pairs
        before = after
