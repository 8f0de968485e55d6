"""Read input tables as streams and apply each micro-batch to the warehouse exactly once."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.schemas import SCHEMAS
from stageflow.sources.literals import create_literal_table
from stageflow.sources.storage import exists
from stageflow.sources.warehouse import Warehouse

# No stream drops late rows, so state is never evicted and must be stored on disk rather than on the heap.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BatchHandler = Callable[[Warehouse, DataFrame], None]


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream, using the table's declared schema.

    The path is passed as a glob pattern, because the file source otherwise requires a directory.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{name}[.]parquet")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` sends all duplicates of a row to one task, whereas an aggregation combines them
    before the shuffle. The state holds each row's first and last batch timestamps, which match only for new rows.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless the session already sets a provider."""
    configured_provider = spark.conf.get(STATE_STORE_SETTING, None)
    spark.conf.set(STATE_STORE_SETTING, configured_provider or STATE_STORE)
    try:
        yield
    finally:
        if configured_provider is None:
            spark.conf.unset(STATE_STORE_SETTING)


def process_available_batches(
    stream: DataFrame, warehouse: Warehouse, job: str, apply_batch: BatchHandler
) -> None:
    """Process all input that has arrived since the job last ran, then stop.

    Spark's checkpointing delivers each batch at least once. The batch ID is committed in the same
    transaction as its writes, so a replay after a crash is detected. A replayed batch is still fully
    consumed so that stateful operators can commit, but it does not modify any table.
    """
    spark = warehouse.spark
    progress_key = f"{job}_batch"
    checkpoint = f"{warehouse.root}/_checkpoints/{job}"
    if warehouse.progress(progress_key) is not None and not exists(spark, checkpoint):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so it is unknown which input the tables already hold"
        )

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.progress(progress_key, -1):
            batch.write.format("noop").mode("append").save()
            return
        with warehouse.transaction():
            apply_batch(warehouse, batch)
            warehouse.record(progress_key, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply_batch_once)
        .trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(spark):
        query = writer.start(checkpointLocation=checkpoint)
    query.awaitTermination()
    if warehouse.progress(progress_key) is None:
        # No input has arrived yet. Apply an empty batch so the job's output tables are still created.
        apply_batch(warehouse, create_literal_table(spark, stream.schema))
