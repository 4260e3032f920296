"""Session settings and shared work folders.

Jobs write their results and cut lineage under the shared folder that the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEW_ROWS = 1_000_000  # short rows, such as ids, that every executor can hold


def build_session(master: str = "local[*]", app: str = "syncledger", **conf) -> SparkSession:
    """A session configured the way the jobs expect: UTC clock, AQE with skew splitting."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a private folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="syncledger-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named path under the shared checkpoint folder; Spark's writers create it."""
    return f"{checkpoint_root(spark)}/syncledger/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_all(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """:func:`cut` for several tables at the same time, so that short jobs do not wait for each other."""
    if not tables:
        return {}
    with ThreadPoolExecutor(len(tables)) as pool:
        return dict(zip(tables, pool.map(cut, tables.values())))


def few_or_all(ids: DataFrame) -> DataFrame:
    """``ids``, materialised, for a join with a large table: if they are few, the large table need not be shuffled."""
    ids = cut(ids)
    return F.broadcast(ids) if ids.count() <= FEW_ROWS else ids


def utc_now() -> datetime:
    """The current time as a naive UTC timestamp, read once per job."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
