"""A Merkle manifest of a dataset: one hash that stands for all rows, and a proof for each row.

Every group of rows (say, of one language) has a binary tree over its leaves,
and the groups' roots have one above them. A node is labelled with the interval
of leaf ranks that it covers, so where it belongs follows from numbers alone:
its ancestors are the nodes whose intervals contain its own, and its sibling
covers what is left of the parent's interval.

No node of the lower levels is ever stored. A block of neighbouring leaves is
small enough for one task to hash upwards, and so is a block of such blocks.
Proofs then come down the same way: each block joins the node that contains it
and adds the siblings on its own levels.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import bounded_broadcast, persist_cut

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Levels of a block: it has up to 2 ** 7 nodes.
LEVELS = 7
# On which side of a node a sibling lies; a node at the end of a level may have none.
_ALONE, _LEFT, _RIGHT = b"-", b"<", b">"
_STEP_BYTES = 33


def _hash(digests: Sequence[bytes]) -> bytes:
    return hashlib.sha256("".join(d.hex() for d in digests).encode()).digest()


def leaf_digest(fields: Sequence[str | Column]) -> Column:
    """The SHA-256 digest of a row's values, each with its length in bytes so that no two rows read the same."""

    def value(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.unhex(F.sha2(F.concat(*map(value, fields)).cast("binary"), 256))


class _Block:
    """The nodes above neighbouring nodes of one level, by level and by the first leaf that they cover."""

    def __init__(self, members: dict[int, bytes], level: int, whole: bool):
        self.level, self.layers = level, [members]
        while len(self.layers[-1]) > 1 if whole else len(self.layers) <= LEVELS:
            runs: dict[int, list[bytes]] = {}
            width = 1 << level + len(self.layers)
            for first, digest in self.layers[-1].items():
                runs.setdefault(first - first % width, []).append(digest)
            self.layers.append({first: _hash(run) for first, run in runs.items()})

    @property
    def root(self) -> bytes:
        return next(iter(self.layers[-1].values()))

    def siblings(self, first: int) -> bytes:
        """The siblings on the way from a member to the block's root, each with its side."""
        path = []
        for k, layer in enumerate(self.layers[:-1]):
            half = 1 << self.level + k
            first -= first % half
            parent = first - first % (2 * half)
            rest = parent if first > parent else parent + half  # what the parent covers besides this node
            if rest in layer:
                path.append((_LEFT if rest < first else _RIGHT) + layer[rest])
            else:
                path.append(_ALONE + bytes(32))
        return b"".join(path)


def _steps(path: bytes) -> list[tuple[bytes, bytes]]:
    return [(path[k : k + 1], path[k + 1 : k + _STEP_BYTES]) for k in range(0, len(path), _STEP_BYTES)]


def fold(leaf: bytes, path: bytes) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for side, other in _steps(path):
        leaf = _hash([leaf] if side == _ALONE else [other, leaf] if side == _LEFT else [leaf, other])
    return leaf


def _ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``first``, the rank from 0 within its ``tree``, and ``leaves``, the size of the tree.

    Rows are sorted over all tasks at once, so a tree may be of any size.
    """
    placed = persist_cut(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("place", F.monotonically_increasing_id()),
        "leaves",
    ).withColumn("task", F.shiftright("place", 33))
    # One row for each task, and one more for each tree.
    counts = persist_cut(placed.groupBy("tree", "task").agg(F.min("place").alias("start"), F.count("*").alias("n")), "tasks")
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("start")).alias("shift"), F.sum("n").over(tree).alias("leaves"))
    return placed.join(bounded_broadcast(counts), ["tree", "task"]).withColumn("first", F.col("place") + F.col("shift"))


def _blocks(nodes: DataFrame, level: int, columns: Sequence[str] = ("first", "digest")) -> DataFrame:
    """Neighbouring nodes of ``level`` together: (tree, leaves, first, last, members)."""
    width = level + LEVELS
    bucket = F.shiftright("first", width)
    return persist_cut(
        nodes.groupBy("tree", "leaves", bucket.alias("bucket"))
        .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("members"))
        .select(
            "tree", "leaves", F.shiftleft("bucket", width).alias("first"),
            F.least(F.shiftleft(F.col("bucket") + 1, width), "leaves").alias("last"), "members",
        ),
        "blocks",
    )


def _block(level: int, leaves: int, last: int, members: list[dict]) -> _Block:
    whole = members[0]["first"] == 0 and last == leaves
    return _Block({m["first"]: m["digest"] for m in members}, level, whole)


def _climb(leaves: DataFrame, columns: Sequence[str]) -> tuple[list[DataFrame], DataFrame]:
    """The blocks by level, from the leaves up, and (tree, digest) of the roots."""
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    levels, nodes = [], leaves
    while True:
        level = LEVELS * len(levels)
        levels.append(_blocks(nodes, level, columns if not levels else ("first", "digest")))

        def roots(parts: Iterator[pa.RecordBatch], level: int = level) -> Iterator[pa.RecordBatch]:
            for part in parts:
                values = zip(*(part.column(k) for k in range(1, 5)))
                found = [_block(level, n.as_py(), last.as_py(), members.as_py()).root for n, _, last, members in values]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(found, pa.binary())], ["tree", "leaves", "first", "digest"])

        nodes = persist_cut(levels[-1].mapInArrow(roots, "tree string, leaves long, first long, digest binary"), "nodes")
        if most <= 1 << level + LEVELS:
            return levels, nodes.select("tree", "digest")


def _with_paths(blocks: DataFrame, level: int, paths: DataFrame) -> DataFrame:
    """``blocks`` with the siblings above each, from the node that contains it. ``paths``: tree, first, last, path."""
    node = paths.select("tree", F.col("first").alias("node_first"), F.col("last").alias("node_last"), "path")
    bucket = F.shiftright("first", level + LEVELS)
    node = node.withColumn("bucket", F.shiftright("node_first", level + LEVELS))
    inside = (F.col("first") >= F.col("node_first")) & (F.col("last") <= F.col("node_last"))
    return blocks.withColumn("bucket", bucket).join(node, ["tree", "bucket"]).where(inside)


def _descend(levels: list[DataFrame], paths: DataFrame, lowest: int) -> DataFrame:
    """The siblings above each member of the blocks on level ``lowest``: (tree, first, last, path)."""
    for k in reversed(range(lowest, len(levels))):
        level = LEVELS * k

        def below(parts: Iterator[pa.RecordBatch], level: int = level) -> Iterator[pa.RecordBatch]:
            for part in parts:
                rows = []
                for tree, leaves, last, members, path in zip(*part.columns):
                    tree, leaves, members, path = tree.as_py(), leaves.as_py(), members.as_py(), path.as_py()
                    block = _block(level, leaves, last.as_py(), members)
                    for first in block.layers[0]:
                        rows.append((tree, first, min(first + (1 << level), leaves), block.siblings(first) + path))
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.binary())
                columns = zip(*rows) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["tree", "first", "last", "path"])

        joined = _with_paths(levels[k], level, paths).select("tree", "leaves", "last", F.expr("transform(members, m -> struct(m.first, m.digest))").alias("members"), "path")
        paths = persist_cut(joined.mapInArrow(below, "tree string, first long, last long, path binary"), "paths")
    return paths


def prove(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group: str = "lang",
    order: str = "doc_id",
    received: Mapping[str, str] | None = None,
) -> DataFrame:
    """The manifest's root, and for every row the proof that it belongs to the dataset.

    A leaf is the digest of a row's ``fields``. Rows of one ``group`` ascend by
    ``order``; the groups' roots ascend by group, a missing one first. Two
    neighbouring nodes become the digest of both; the last of an odd number
    becomes the digest of itself alone.

    ``received`` names columns that hold a field's value as somebody else got
    it. The root is then folded from those values and the original siblings,
    and differs from the manifest's if anything was changed.

    Returns one row per input row: the ``order`` column, leaf, subroot, root,
    proof_sha256 (of the siblings from the leaf up), folded_root and verified.
    Missing values count as such, not as empty. Rows with the same ``order``
    value, or none, are ordered by their digests, so the root depends only on
    what the table holds. An empty table gives no rows.
    """
    received = received or {}
    got = leaf_digest([received.get(name, name) for name in fields]) if received else F.lit(None).cast("binary")
    rows = docs.select(
        # Unlike null, this key can be joined on; it sorts the same way.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("id"), leaf_digest(fields).alias("digest"), got.alias("received"),
    )
    levels, subroots = _climb(_ranked(rows, ["id", "digest"]), ("first", "digest", "id", "received"))
    groups = persist_cut(_ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]), "groups")
    top, roots = _climb(groups, ("first", "digest"))
    whole = groups.select("tree", F.lit(0).cast("long").alias("first"), F.col("leaves").alias("last"), F.lit(b"").alias("path")).distinct()
    above = _descend(top, whole, 0).join(groups.select("first", "name", "digest", "leaves"), "first")
    above = persist_cut(above.select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot")), "groups")
    sizes = levels[-1].select("tree", F.lit(0).cast("long").alias("first"), F.col("leaves").alias("last")).distinct()
    paths = _descend(levels, sizes.join(above.select("tree", "path"), "tree"), 1)
    root = next((bytes(r.digest) for r in roots.collect()), b"")  # one row

    def proofs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = []
            for leaves, last, members, path, subroot in zip(*part.columns):
                members, path, subroot = members.as_py(), path.as_py(), subroot.as_py().hex()
                block = _block(0, leaves.as_py(), last.as_py(), members)
                for m in members:
                    siblings = block.siblings(m["first"]) + path
                    proof = _hash([other for side, other in _steps(siblings) if side != _ALONE])
                    folded = fold(m["received"] or m["digest"], siblings)
                    found.append((m["id"], m["digest"].hex(), subroot, root.hex(), proof.hex(), folded.hex(), folded == root))
            columns = list(zip(*found)) if found else [[]] * 7
            ids = pa.array(columns[0], part.column(2).type.value_type.field("id").type)
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns[1:6], [pa.string()] * 5), pa.array(columns[6], pa.bool_())], names)

    names = [order, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    kinds = [docs.schema[order].dataType.simpleString(), *["string"] * 5, "boolean"]
    blocks = _with_paths(levels[0], 0, paths).join(bounded_broadcast(above.select("tree", "subroot")), "tree")
    return blocks.select("leaves", "last", "members", "path", "subroot").mapInArrow(
        proofs, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds))
    )
