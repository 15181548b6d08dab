"""Applying the statement change feed continuously to a statements table kept in buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gavel.operators.changes import apply_changes, as_state, live_statements
from gavel.sources.schemas import STATEMENT_CHANGES, STATEMENTS
from gavel.sources.versioned import BucketedTable

STATE = T.StructType([*STATEMENTS.fields, T.StructField("_changed_at", T.TimestampNTZType()),
                      T.StructField("_change_id", T.LongType()), T.StructField("_deleted", T.BooleanType())])


def change_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(STATEMENT_CHANGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def statements_table(spark: SparkSession, root: str, keys_per_bucket: int = 50_000) -> BucketedTable:
    """The current state of every statement, with the change that made it."""
    return BucketedTable(spark, root, STATE, "statement_no", keys_per_bucket)


def seed_statements(table: BucketedTable, statements: DataFrame) -> None:
    """Start the table from a statements snapshot, unless it already has a version."""
    if not table.current()[0]:
        table.merge(as_state(statements), lambda _, rows: rows)


def merge_changes(table: BucketedTable, changes: DataFrame) -> list[int]:
    """Merge changes into the buckets of their statements; changes already in the table are ignored."""
    return table.merge(changes, apply_changes)


def start_change_upserts(changes: DataFrame, table: BucketedTable, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Merge each batch of changes into ``table``, rewriting only the buckets it touches.

    Each row keeps the version of the change that made it, and only a newer
    change replaces it. A batch that is applied again after a restart, or by a
    stream with a new checkpoint, therefore changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_changes(table, batch)

    writer = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_statements(table: BucketedTable) -> DataFrame:
    return live_statements(table.read())
