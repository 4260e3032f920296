"""Exact duplicates found by a stream whose keyed state never expires.

Each text is reduced to the SHA-256 digest of its characters without ASCII white space. A
streaming aggregation keeps, per digest, how many rows had it and which row stays: the stable
identifier and the locator under which its content is found again. The state lives in RocksDB
on the executors' disks with its snapshots in the checkpoint folder, so it is bounded by disk,
survives lost executors, and a later run over new documents continues from it.

A digest that was seen before is a hit, and hits are not trusted: the texts behind them are read
again and compared byte by byte with the text that stays. An index that lasts across runs also
keeps one text per digest, so that later copies can be compared with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncledger.llm.columns import id_key, one_of_each, packed, text_or_empty, without_white_space
from syncledger.session import new_work_dir, stored, utc_now

# Many small state partitions would each reserve megabytes of disk in advance and upload whole
# snapshots; without that they take what their rows need.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text without ASCII white space, in UTF-8."""
    return F.sha2(without_white_space(text_or_empty(text)), 256)


def _rank(n_chars: str, doc_id: str) -> Column:
    """The smallest rank stays: most code points, then smallest doc_id, NULL ids last."""
    return F.struct((-F.col(n_chars)).alias("minus_chars"), F.col(doc_id).isNull().alias("no_id"),
                    F.col(doc_id).alias("doc_id"))


class DuplicateIndex:
    """The state of one corpus in ``folder``: feed it documents, then read its groups."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def add(self, fingerprints: DataFrame) -> None:
        """Stream new rows (digest, n_chars, doc_id, locator) through the state."""
        inbox = f"{self.folder}/inbox"
        fingerprints.write.mode("append").parquet(inbox)
        before = {key: self.spark.conf.get(key, None) for key in STATE_STORE}
        for key, value in STATE_STORE.items():
            self.spark.conf.set(key, value)
        try:
            arrivals = self.spark.readStream.schema(fingerprints.schema).parquet(inbox)
            state = arrivals.groupBy("digest").agg(
                F.count("*").alias("group_size"),
                F.min(F.struct(_rank("n_chars", "doc_id").alias("rank"), "locator")).alias("stays"))
            query = (state.writeStream.outputMode("update").trigger(availableNow=True)
                     .option("checkpointLocation", f"{self.folder}/state")
                     .foreachBatch(self._save).start())
            query.awaitTermination()
        finally:
            for key, value in before.items():
                if value is None:
                    self.spark.conf.unset(key)
                else:
                    self.spark.conf.set(key, value)

    def _save(self, changed: DataFrame, batch: int) -> None:
        # A batch that is run again after a failure replaces its own folder.
        changed.write.mode("overwrite").parquet(f"{self.folder}/groups/batch={batch}")

    def groups(self) -> DataFrame:
        """digest, group_size, keep_id, keep_chars and keep_locator as of the last batch."""
        changes = self.spark.read.parquet(f"{self.folder}/groups")
        last = changes.groupBy("digest").agg(F.max_by(F.struct("group_size", "stays"), "batch").alias("g"))
        return last.select("digest", F.col("g.group_size").alias("group_size"),
                           F.col("g.stays.rank.doc_id").alias("keep_id"),
                           (-F.col("g.stays.rank.minus_chars")).alias("keep_chars"),
                           F.col("g.stays.locator").alias("keep_locator"))


def _fingerprinted(docs: DataFrame) -> DataFrame:
    text = F.col("row.text")
    return packed(docs).select("row", digest(text).alias("digest"),
                               F.length(text_or_empty(text)).cast("long").alias("n_chars"))


def keep_texts(docs: DataFrame, folder: str) -> DataFrame:
    """digest and kept_text, one text for every digest in ``folder``, after adding those that are new in ``docs``."""
    texts = _fingerprinted(docs).select("digest", without_white_space(text_or_empty("row.text")).alias("kept_text"))
    texts.limit(0).write.mode("append").parquet(folder)
    known = docs.sparkSession.read.schema(texts.schema).parquet(folder)
    texts.join(known, "digest", "left_anti").dropDuplicates(["digest"]).write.mode("append").parquet(folder)
    return docs.sparkSession.read.schema(texts.schema).parquet(folder)


def check_bytes(docs: DataFrame, groups: DataFrame, texts: DataFrame | None = None) -> None:
    """Compare every text of a group with the text that stays; raise if a digest is shared by chance.

    ``texts`` are those kept of all runs, for groups whose text that stays may not be in ``docs``.
    """
    rows = _fingerprinted(docs).select("digest", "n_chars", F.col("row.doc_id").alias("doc_id"),
                                       text_or_empty("row.text").alias("text"))
    hits = stored(rows.join(groups.filter("group_size > 1"), "digest"), "duplicate-hits")
    stays = hits.filter(F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars")))
    # Rows that repeat doc_id and text all match the one that stays; one text for each digest is enough.
    stays = stays.select("digest", without_white_space(F.col("text")).alias("kept_text")).dropDuplicates(["digest"])
    differing = hits.join(stays if texts is None else texts, "digest").filter(without_white_space(F.col("text")) != F.col("kept_text"))
    if not differing.isEmpty():
        raise ValueError("different texts share a SHA-256 digest")


def find_duplicates(docs: DataFrame, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """One row per document, and the groups: (doc_id, keep_id, group_size, kept, text_sha256), groups.

    Texts are equal when they agree after deleting ASCII white space; NULL counts as empty. Of
    equal texts the row with the most code points stays, then the smallest doc_id; a NULL doc_id
    comes last. Of rows that repeat both doc_id and length one stays. An empty table gives no rows.
    ``folder`` holds the state of the index, a new one under the checkpoint folder by default. With
    the folder of earlier runs, their documents count as well, and of repeated rows the earliest stays.
    """
    spark = docs.sparkSession
    # Locators of earlier runs differ and sort first.
    run = f"{utc_now():%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}:"
    prints = stored(_fingerprinted(docs).select(
        "digest", "n_chars", F.col("row.doc_id").alias("doc_id"),
        F.concat(F.lit(run), F.monotonically_increasing_id().cast("string")).alias("locator")), "fingerprints")
    texts = keep_texts(docs, f"{folder.rstrip('/')}/texts") if folder else None
    index = DuplicateIndex(spark, folder or new_work_dir(spark, "duplicates"))
    index.add(prints)
    groups = stored(index.groups(), "duplicate-groups") if not prints.isEmpty() else _no_groups(prints)
    check_bytes(docs, groups, texts)
    decided = prints.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("locator") == F.col("keep_locator")).alias("kept"),
        F.col("digest").alias("text_sha256"))
    return decided, groups


def _no_groups(prints: DataFrame) -> DataFrame:
    return prints.select("digest", F.lit(0).cast("long").alias("group_size"), F.col("doc_id").alias("keep_id"),
                         F.col("n_chars").alias("keep_chars"), F.col("locator").alias("keep_locator")).limit(0)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``find_duplicates``."""
    _, groups = find_duplicates(docs)
    keys = ["digest", "n_chars", "doc_key"]
    stays = groups.select("digest", F.col("keep_chars").alias("n_chars"), id_key("keep_id").alias("doc_key"))
    matched = _fingerprinted(docs).withColumn("doc_key", id_key("row.doc_id")).join(stays, keys)
    # Only rows that repeat their doc_id and text can still share all three keys.
    return one_of_each(matched, *keys).select("row.*")
