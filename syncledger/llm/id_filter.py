"""Leaving out most rows that a join on ids would drop, before they are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB for any number of ids


def _bit(*columns: Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BITS)) + 1  # the bitmap functions count from 1


def split_by_ids(rows: DataFrame, columns: list[str], ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows whose ``columns`` are among those of ``ids`` with few others, and the rest.

    Every task holds a bitmap with a bit set for the hash of each id. Long rows, such as texts, then
    need no shuffle unless they are likely to join; the join itself must still follow.
    """
    bit = _bit(*[F.col(c) for c in columns])
    parts = ids.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    bits = np.zeros((BITS // 32768, 4096), np.uint8)
    for part in parts:
        bits[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bits.ravel())

    def matching(wanted: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column("id_bit").to_numpy() - 1
                there = ((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool)
                yield batch.drop_columns(["id_bit"]).filter(pa.array(there == wanted))

        return rows.withColumn("id_bit", bit).mapInArrow(run, rows.schema)

    return matching(True), matching(False)


def probably_among(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """All rows whose ``column`` is among those of ``ids``, and few others (see :func:`split_by_ids`)."""
    return split_by_ids(rows, [column], ids)[0]
