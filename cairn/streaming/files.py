"""Streams of staged file loads and catalog extracts applied to maintained tables.

Each micro-batch is folded into a table: file loads keep the row with the greatest load time
per path; catalog extracts are merged into the column history. Both folds give the same table
when a micro-batch is applied twice, so a batch replayed after a restart from the checkpoint
changes nothing further. Tables are partitioned by repository or server, so a batch replaces
only those it has rows for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators import catalog as cat
from cairn.operators.documents import latest_files
from cairn.operators.history import scd_merge
from cairn.sources.tables import COLUMN_KEY
from cairn.streaming.logs import run_until_drained
from cairn.streaming.tables import FoldedTable


PARTS = 256


def spread(value: str | Column) -> Column:
    """One of ``PARTS`` parts for a repository or server, so their number stays bounded."""
    return F.pmod(F.hash(value), F.lit(PARTS))


def run_file_ingest(stream: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Keep the latest load of every path in the file table in ``folder``."""
    table = FoldedTable(stream.sparkSession, folder, stream.schema,
                        spread(F.substring_index("full_name", "\\", 1)))

    def newest(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return latest_files(stored.unionByName(latest_files(batch)))

    run_until_drained(stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, batch_id: table.fold(batch, batch_id, newest))
         .trigger(availableNow=True).start())
    return table.read()


def run_catalog_history(stream: DataFrame, history: DataFrame, folder: str, checkpoint: str,
                        constraints: DataFrame, usage: DataFrame, as_of,
                        tracked: list[str], overwritten: list[str]) -> DataFrame:
    """Merge column extracts, as those of the servers they hold, into the column history in
    ``folder`` as they arrive; it starts as ``history``."""
    table = FoldedTable(stream.sparkSession, folder, history.schema, spread("server_name"))
    if not table.exists():
        table.fill(history)

    def merge(stored: DataFrame, staged: DataFrame) -> DataFrame:
        return scd_merge(stored, staged, COLUMN_KEY, tracked, overwritten, as_of, "column_sk",
                         key_floor=table.read())

    run_until_drained(stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, batch_id: table.fold(
             cat.column_inventory(batch, constraints, usage), batch_id, merge))
         .trigger(availableNow=True).start())
    return table.read()
