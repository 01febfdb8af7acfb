"""Best routes over matrices read as networks of links, all networks at once.

Which route is best depends on two operations: how a link extends a route, and
whether smaller or larger values are better. Adding lengths gives the shortest
route, the least capacity the widest one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import persist_cut


def best_routes(
    links: DataFrame,
    starts: DataFrame,
    extend: Callable[[Column, Column], Column] = lambda route, link: route + link,
    largest: bool = False,
) -> DataFrame:
    """The best route from the starts to every index that one can reach.

    ``links`` has (operand_id, i, j, v), ``starts`` (operand_id, idx, value).
    ``extend`` gives a route's value from that of the route before its last
    link and the link's own, and must never better it. Returns (operand_id,
    idx, value, via), with via the index before it, null at a start.

    Each round extends only the routes that the round before has bettered, and
    the search ends when there are none.
    """
    rank = (lambda value: -value) if largest else (lambda value: value)
    kind = links.schema["i"].dataType
    found = starts.select("operand_id", "idx", "value", F.lit(None).cast(kind).alias("via"), F.lit(True).alias("new"))
    while True:
        found = persist_cut(found, "routes")
        front = found.where("new").select("operand_id", F.col("idx").alias("i"), "value")
        if front.isEmpty():
            return found.drop("new")
        # Each index is in front once, so a join key forms no more rows than it has links.
        longer = front.join(links, ["operand_id", "i"]).select("operand_id", F.col("j").alias("idx"), extend(F.col("value"), F.col("v")).alias("value"), F.col("i").alias("via"), F.lit(True).alias("new"))
        # Of equal routes the one found first stays, so that none is extended twice.
        best = F.min(F.struct(rank(F.col("value")).alias("rank"), "new", "via", "value")).alias("best")
        found = found.withColumn("new", F.lit(False)).union(longer).groupBy("operand_id", "idx").agg(best).select("operand_id", "idx", "best.value", "best.via", "best.new")
