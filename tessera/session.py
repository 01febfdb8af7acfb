"""Session-level helpers: shared work folders and size-checked broadcasts.

Jobs that cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session with no
such setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Largest number of rows a side table may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def build_session(app_name: str = "tessera", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    The cluster's ``spark.checkpoint.dir`` wins. A local session without one
    gets a new temporary folder; a cluster session without one is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tessera-work/{name}-{uuid.uuid4().hex[:12]}"


def is_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` provably has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the
    DataFrame is returned unchanged and the planner (with adaptive skew-join
    handling) chooses a shuffled join instead.
    """
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def persist_cut(df: DataFrame, name: str = "cut") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder.

    Returns the table read back, so later plans start from the written files:
    the lineage is cut, the input is computed once (a reliable checkpoint
    would compute it twice), and a lost executor recomputes nothing before it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_rows(df: DataFrame, stored: bool = False) -> DataFrame:
    """(row, content): a unique number for every row of ``df``, and its columns as one struct.

    Readers of the result all see the same numbers. Rows are copied for this,
    unless ``df`` is ``stored``: Parquet files as they are read, without joins
    or generated rows. A row's place in its file then gives the number.
    """
    content = F.struct(*df.columns).alias("content")
    if not stored:
        return persist_cut(df.select(F.monotonically_increasing_id().alias("row"), content), "numbered")
    place = df.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), content)
    files = place.select("file").distinct().withColumn("number", F.row_number().over(Window.orderBy("file")))
    files = bounded_broadcast(persist_cut(files, "files"))
    return place.join(files, "file").select((F.shiftleft(F.col("number").cast("long"), 40) + F.col("row")).alias("row"), "content")
