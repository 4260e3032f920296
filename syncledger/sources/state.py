"""State snapshots: the five tables read with declared schemas and written as Parquet folders.

A snapshot is a folder holding ``<table>.parquet`` for each table. Jobs never update a folder in
place: they write the tables they change to a new folder, which is also how lineage is cut.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncledger.functions.ids import norm_uuid
from syncledger.schema import SCHEMAS, STATE_TABLES, UUID_COLUMNS

# Columns each written table is clustered by within its files, so that a scan for a few keys
# can skip row groups by their min/max statistics.
CLUSTER_BY = {
    "sync_entities": ("file_id",),
    "entity_history": ("sync_id",),
    "sync_files": ("sync_id",),
}


@dataclass(frozen=True)
class State:
    """The five state tables as lazy DataFrames."""

    sync_runs: DataFrame
    sync_files: DataFrame
    sync_entities: DataFrame
    changesets: DataFrame
    entity_history: DataFrame

    def with_tables(self, **tables: DataFrame) -> "State":
        return replace(self, **tables)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table with its declared schema and no other change."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def normalize_ids(df: DataFrame, name: str) -> DataFrame:
    """Trim and lower-case the uuid columns of a state table; entity ids keep their text."""
    cols = UUID_COLUMNS.get(name, ())
    return df.withColumns({c: norm_uuid(c) for c in cols}) if cols else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One state table with declared schema and normalised uuid columns."""
    return normalize_ids(read_raw(spark, root, name), name)


def read_state(spark: SparkSession, root: str) -> State:
    """All five state tables of the snapshot in ``root``, lazily."""
    return State(**{name: read_table(spark, root, name) for name in STATE_TABLES})


def write_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write one table into the snapshot folder ``root`` and return it read back."""
    keys = CLUSTER_BY.get(name)
    out = df.sortWithinPartitions(*keys) if keys else df
    out.write.mode("errorifexists").parquet(table_path(root, name))
    return read_raw(df.sparkSession, root, name)


def write_state(state: State, root: str, tables=STATE_TABLES) -> State:
    """Write the named tables of ``state`` to ``root``; the returned state reads them back."""
    written = {name: write_table(state.table(name), root, name) for name in tables}
    return state.with_tables(**written)


def load_state(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read, normalise and de-duplicate a snapshot and write it clean to ``target``.

    Returns one row per table with the rows read and the rows written. Orphans and NULLs are
    kept; only exact repeats (after id normalisation) are dropped, so running the job again
    on its own output writes the same rows.
    """
    counts = []
    for name in STATE_TABLES:
        raw = read_raw(spark, source, name)
        clean = normalize_ids(raw, name).dropDuplicates()
        written = write_table(clean, target, name)
        counts.append((name, raw.count(), written.count()))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_written bigint")


def read_closure_requests(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["closure_requests"]).parquet(table_path(root, "closure_requests"))


def read_api_requests(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["api_requests"]).parquet(table_path(root, "api_requests"))
