"""Re-landed operand files: which version is current, what changed, and a
matrix entry table that always holds each path's current version.

A path may be landed many times, each time as a new operand_id. The current
version is the one with the latest modified_at (ties to the larger
operand_id) - never simply the last to arrive, since re-landed versions can
carry an earlier time than the version they follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import bounded_broadcast, work_path
from tessera.sources import text
from tessera.sources.tables import Tables


def _latest_first():
    """Version order, newest first: modified_at, then operand_id, both descending."""
    return [F.col("modified_at").desc(), F.col("operand_id").desc()]


def current_versions(catalog: DataFrame) -> DataFrame:
    """One row per path: current_id, current_modified_at, versions, superseded."""
    latest = F.max_by(
        F.struct("operand_id", "modified_at"), F.struct("modified_at", "operand_id")
    )
    return (
        catalog.where(F.col("path").isNotNull())
        .groupBy("path")
        .agg(latest.alias("_cur"), F.count("*").alias("versions"))
        .select(
            "path",
            F.col("_cur.operand_id").alias("current_id"),
            F.col("_cur.modified_at").alias("current_modified_at"),
            F.col("versions").cast("bigint").alias("versions"),
            (F.col("versions") - 1).cast("bigint").alias("superseded"),
        )
    )


def current_operand_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every landed file path."""
    return current_versions(Tables(spark, folder).operands)


def version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Cells that changed between the current and the previous version of each
    re-landed grid path: 'added', 'removed' or 'changed' (NaN equals NaN)."""
    t = Tables(spark, folder)
    grids = t.operands.where((F.col("layout") == "grid") & F.col("path").isNotNull())
    ranked = grids.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("path").orderBy(*_latest_first()))
    ).withColumn("_versions", F.count("*").over(Window.partitionBy("path")))
    two = ranked.where((F.col("_versions") >= 2) & (F.col("_rank") <= 2)).select(
        "operand_id", "path", "_rank"
    )
    cells = text.read_matrix(t.file_lines, _only(t.operands, two)).join(
        bounded_broadcast(two), "operand_id", "inner"
    )
    new = cells.where(F.col("_rank") == 1).select("path", "i", "j", F.col("v").alias("new_v"))
    old = cells.where(F.col("_rank") == 2).select("path", "i", "j", F.col("v").alias("old_v"))
    both = new.join(old, ["path", "i", "j"], "full_outer")
    change = (
        F.when(F.col("old_v").isNull(), F.lit("added"))
        .when(F.col("new_v").isNull(), F.lit("removed"))
        .when(F.col("old_v") != F.col("new_v"), F.lit("changed"))
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "path", "i", "j", "change", "old_v", "new_v"
    )


def _only(catalog: DataFrame, ids: DataFrame) -> DataFrame:
    """The catalog rows listed in ``ids``, so that no other operand's text is parsed."""
    return catalog.join(ids.select("operand_id"), "operand_id", "left_semi")


def _text_matrix_entries(t: Tables, ids: DataFrame) -> DataFrame:
    """Entries of the grid and triplet operands listed in ``ids`` (operand_id, path)."""
    wanted = _only(t.operands, ids)
    grid = text.read_matrix(t.file_lines, wanted)
    trip = text.read_triplets(t.file_lines, wanted)
    return grid.unionByName(trip).join(bounded_broadcast(ids), "operand_id", "inner").select(
        "path", "operand_id", "i", "j", "v"
    )


def merge_current_text_matrices(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A matrix entry table holding, for every text matrix path, only its current version.

    Writes the table under ``<out>/entries`` with the version ledger under
    ``<out>/ledger`` (see :func:`merge_landed_versions` for adding later
    landings) and returns the entries.
    """
    out = out or work_path(spark, "merge_current_text_matrices")
    t = Tables(spark, folder)
    return merge_landed_versions(spark, None, t, out)


def merge_landed_versions(spark: SparkSession, previous: str | None, landed: Tables,
                          out: str) -> DataFrame:
    """Merge newly landed text matrix versions into an entry table keyed by path.

    ``previous`` is the folder of an earlier merge (or None); ``landed``
    holds the new catalog rows and their lines. The new table is written to
    ``out`` as a new generation: the ledger of every version seen, and the
    entries of each path's winning version. Paths whose winner did not change
    keep their entries; paths with a new winner get its entries, which
    replaces (upserts) the superseded version's. The winner is a maximum over
    all versions seen, so the result does not depend on the merge order.
    """
    # Every version with a path takes part in deciding the current one; only
    # grid and triplet versions have matrix entries, so a path whose current
    # version is anything else (or failed to load) keeps no entries.
    new_versions = landed.operands.where(F.col("path").isNotNull()).select(
        "path", "operand_id", "modified_at"
    )
    if previous is not None:
        old_ledger = spark.read.parquet(f"{previous}/ledger")
        ledger = old_ledger.unionByName(new_versions).dropDuplicates(["operand_id"])
    else:
        ledger = new_versions
    ledger.write.mode("errorifexists").parquet(f"{out}/ledger")
    ledger = spark.read.parquet(f"{out}/ledger")
    winners = current_versions(ledger).select("path", F.col("current_id").alias("operand_id"))
    fresh = _text_matrix_entries(landed, winners)
    if previous is not None:
        kept = spark.read.parquet(f"{previous}/entries").join(
            bounded_broadcast(winners), ["path", "operand_id"], "left_semi"
        )
        # A winner's entries come from its own landing only, so a version never
        # appears twice even when it is merged again.
        fresh_ids = fresh.select("operand_id").distinct()
        entries = kept.join(fresh_ids, "operand_id", "left_anti").unionByName(fresh)
    else:
        entries = fresh
    entries.select("path", "operand_id", "i", "j", "v").write.mode("errorifexists").parquet(
        f"{out}/entries"
    )
    return spark.read.parquet(f"{out}/entries")


# Reference SQL (DuckDB) over the tables as views, used to test the jobs above.
CURRENT_OPERAND_VERSIONS_SQL = """
SELECT path, arg_max(operand_id, (modified_at, operand_id)) AS current_id,
       max(modified_at) AS current_modified_at, count(*) AS versions, count(*) - 1 AS superseded
FROM operands WHERE path IS NOT NULL GROUP BY path
"""

VERSION_CHANGES_SQL = r"""
WITH g AS (
  SELECT operand_id, path,
         row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, operand_id DESC) AS rk,
         count(*) OVER (PARTITION BY path) AS nv
  FROM operands WHERE layout = 'grid' AND path IS NOT NULL
),
two AS (SELECT * FROM g WHERE nv >= 2 AND rk <= 2),
dl AS (
  SELECT DISTINCT ON (operand_id, file_name, byte_offset) operand_id, file_name, byte_offset, line FROM file_lines
),
nl AS (
  SELECT dl.operand_id, row_number() OVER (PARTITION BY dl.operand_id ORDER BY file_name, byte_offset) - 1 AS i,
         list_filter(regexp_split_to_array(line, '[\s,]+'), lambda x: x <> '') AS toks
  FROM dl WHERE operand_id IN (SELECT operand_id FROM two)
),
cells AS (
  SELECT operand_id, i, CAST(p - 1 AS BIGINT) AS j,
    CASE WHEN NOT regexp_full_match(toks[p], '[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))') THEN NULL
         ELSE coalesce(TRY_CAST(toks[p] AS DOUBLE), 'nan'::DOUBLE) END AS v
  FROM nl, range(1, len(toks) + 1) r(p)
),
c AS (SELECT two.path, two.rk, cells.i, cells.j, cells.v FROM cells JOIN two USING (operand_id)
      WHERE v IS NOT NULL AND v <> 0),
n AS (SELECT * FROM c WHERE rk = 1), o AS (SELECT * FROM c WHERE rk = 2)
SELECT coalesce(n.path, o.path) AS path, coalesce(n.i, o.i) AS i, coalesce(n.j, o.j) AS j,
  CASE WHEN o.v IS NULL THEN 'added' WHEN n.v IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.v AS old_v, n.v AS new_v
FROM n FULL OUTER JOIN o ON n.path = o.path AND n.i = o.i AND n.j = o.j
WHERE o.v IS NULL OR n.v IS NULL OR NOT (o.v = n.v OR (isnan(o.v) AND isnan(n.v)))
"""
