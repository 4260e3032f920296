"""API-style JSON export of runs and the upgrade of older run exports to the current schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.schema import SYNC_RUNS

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Backfill values the schema migrations give columns that older exports lack. geometry_type
# has no default and must be supplied by the caller.
LEGACY_DEFAULTS = {"run_number": 0, "base_sync_id": None, "metadata": None}


def sync_json(runs: DataFrame) -> DataFrame:
    """One JSON object per run: camelCase keys, ISO UTC dates, explicit nulls, nested metadata."""
    def iso(c):
        return F.date_format(F.col(c), ISO_MILLIS)

    obj = F.struct(
        F.col("id").alias("id"), iso("dump_date").alias("dumpDate"), iso("start_date").alias("startDate"),
        iso("end_date").alias("endDate"), F.col("status").alias("status"), F.col("layer_id").alias("layerId"),
        F.col("is_full").alias("isFull"), F.col("total_files").alias("totalFiles"),
        F.col("geometry_type").alias("geometryType"), F.col("base_sync_id").alias("baseSyncId"),
        F.col("run_number").alias("runNumber"), F.try_parse_json("metadata").alias("metadata"),
    )
    return runs.select("id", F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def upgrade_legacy_syncs(legacy: DataFrame, geometry_type: str) -> DataFrame:
    """Add the columns later migrations introduced, with their backfill values.

    Columns the input already has keep their values; ``geometry_type`` takes the caller's value.
    """
    have = set(legacy.columns)
    fill = {"geometry_type": geometry_type, **LEGACY_DEFAULTS}
    cols = []
    for f in SYNC_RUNS.fields:
        if f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(fill.get(f.name)).cast(f.dataType).alias(f.name))
    return legacy.select(*cols)
