"""Parquet tables that a stream keeps up to date by folding its micro-batches into them."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.session import new_run_folder
from cairn.sources.partitions import add_partitions, read_partitions, write_exists, written

PART = "table_part"


class FoldedTable:
    """A table stored in partitions, of which a micro-batch replaces only those it has rows for.

    ``part`` places a row by its columns and gives a number or a day, so that the rows of one
    batch fall into few partitions. A batch is one write with the number of the batch. If the
    stream stops before the write has finished, the batch is replayed from the checkpoint on the
    table as it was; a batch whose write has finished is not applied again.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, part: Column):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.part = F.coalesce(part.cast("string"), F.lit("none"))
        self.stored = T.StructType([*schema.fields, T.StructField(PART, T.StringType())])

    def exists(self) -> bool:
        return write_exists(self.spark, self.folder)

    def _rows(self) -> DataFrame:
        return read_partitions(self.spark, self.folder, self.stored, PART)

    def read(self) -> DataFrame:
        return self._rows().select(self.schema.names)

    def _put(self, rows: DataFrame, number: int) -> None:
        add_partitions(rows.select(self.schema.names).withColumn(PART, self.part), self.folder,
                       PART, number)

    def fill(self, rows: DataFrame) -> None:
        """Store the rows that the table starts with."""
        self._put(rows, 0)

    def fold(self, batch: DataFrame, batch_id: int,
             fold: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the rows of the touched partitions by ``fold(stored rows, batch)``."""
        number = batch_id + 1
        if write_exists(self.spark, self.folder, number):
            return
        # the fold reads the batch more than once, but streaming state is read only here
        batch = written(batch, new_run_folder(self.spark, "micro-batch"))
        touched = [r[0] for r in batch.select(self.part).distinct().collect()]
        stored = self._rows().where(F.col(PART).isin(touched)).select(self.schema.names)
        self._put(fold(stored, batch), number)


def upsert_batches(table: FoldedTable, keys: list[str]):
    """A ``foreachBatch`` function replacing the rows whose key appears in the micro-batch (keys
    compared NULL-safely) with the batch's rows."""

    def upsert(stored: DataFrame, batch: DataFrame) -> DataFrame:
        keyset = batch.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
        cond = reduce(lambda a, b: a & b,
                      [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
        return stored.join(keyset, cond, "left_anti").unionByName(batch)

    return lambda batch, batch_id: table.fold(batch, batch_id, upsert)
