"""Base class for streaming jobs, providing the file source, checkpointing and replay."""

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from starloom import schemas
from starloom.session import is_local, with_settings
from starloom.sources.files import FileSystemClient
from starloom.sources.tables import Table

_INBOX_OPTIONS = {
    "recursiveFileLookup": True,
    "maxBytesPerTrigger": 2**36,
    # Disable the age limit. By default, Spark skips files a week older than the newest one seen.
    "maxFileAge": f"{2**63 - 1}ms",
}

# Without a watermark, state is never evicted, so it must be stored on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _streaming_session(spark: SparkSession) -> SparkSession:
    """Return a session configured to use the RocksDB state store.

    Each shuffle partition opens a state store, so local mode caps partitions at the core count.
    """
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    num_partitions = int(spark.conf.get(partitions_key))
    if is_local(sc.master):
        num_partitions = min(num_partitions, sc.defaultParallelism)
    return with_settings(
        spark, _ROCKSDB_STATE_SETTINGS | {partitions_key: str(num_partitions)}
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in `folder`.

    If `folder` already has a checkpoint, the job resumes from it. Each table records its committed
    batch IDs, so a batch that Spark retries after a crash is written only once.
    """

    # Name of the extract that defines the schema of the input files.
    source: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._streaming = _streaming_session(spark)

    def table(self, name: str) -> Table:
        """Return a handle to the named table in the job's directory."""
        return Table(self.spark, f"{self.folder}/{name}")

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""

    @abstractmethod
    def store(self, df: DataFrame, batch: int) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def catch_up(self, input_dir: str) -> None:
        """Process all new Parquet files under `input_dir`, including subdirectories, then stop."""
        self._run(input_dir, availableNow=True)

    def follow(self, input_dir: str, interval: str) -> None:
        """Poll for new files every `interval` (e.g. `5 minutes`) until interrupted."""
        self._run(input_dir, processingTime=interval)

    def replay(self, df: DataFrame, arrivals: int = 3) -> None:
        """Replay stored rows through a new job, to test it or compare it with a batch load.

        Rows are split into `arrivals` chunks, so related rows arrive separately and out of order.
        The job stops after each chunk and restarts from its checkpoint for the next.
        """
        fs = FileSystemClient(self.spark)
        staging_dir = f"{self.folder}/waiting"
        input_dir = f"{self.folder}/inbox"
        chunked_df = df.withColumn("arrival", monotonically_increasing_id() % arrivals)
        chunked_df.write.partitionBy("arrival").parquet(staging_dir)
        if not fs.names_in(staging_dir):
            df.write.parquet(f"{staging_dir}/empty")
        fs.make_folder(input_dir)
        for index, name in enumerate(fs.names_in(staging_dir)):
            fs.move(f"{staging_dir}/{name}", f"{input_dir}/{index}")
            self.catch_up(input_dir)

    def _run(self, input_dir: str, **trigger_options: Any) -> None:
        stream_df = (
            self._streaming.readStream.schema(schemas.EXTRACTS[self.source])
            .options(**_INBOX_OPTIONS)
            .parquet(input_dir)
        )
        query = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger_options)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
