"""A streaming Parquet file source, and a helper that replays a table through it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from pairlink import filesystem
from pairlink.operators.skew import repartition_small_input
from pairlink.sources.versioned import VersionedTable

# By default Spark skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileFeed:
    """A streaming source that watches a directory for new Parquet files.

    Without an ``interval``, a job processes the available files and returns, and can be restarted
    later. With a trigger interval such as ``"1 minute"``, it runs until stopped.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, schema: str) -> DataFrame:
        """Read the files as a streaming DataFrame."""
        return (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .option("maxFileAge", _MAX_FILE_AGE)
            .parquet(self.folder, recursiveFileLookup=True)
        )

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output: str,
    ) -> None:
        """Call ``process_batch`` on each micro-batch of new or updated rows.

        The query resumes from the checkpoint under ``output``. After a failure the last batch is
        retried with the same id, so ``process_batch`` must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{output}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def replay(
    table: DataFrame,
    output: str,
    job: Callable[[FileFeed, str], None],
    n_partitions: int = 3,
) -> None:
    """Backfill a streaming job with a table's unmodified rows, one hash partition at a time.

    The job is restarted for each partition. An interrupted replay resumes where it stopped when
    called again with the same ``output``.
    """
    spark = table.sparkSession
    feed = FileFeed(spark, f"{output}/inbox")
    staging_table = VersionedTable(spark, f"{output}/outbox")
    partition_id = pmod(xxhash64(*table.columns), lit(n_partitions))
    staging_table.write(
        0,
        repartition_small_input(table).withColumn("delivery", partition_id),
        partition_by=["delivery"],
    )
    pending_dirs = filesystem.matching(
        spark, f"{staging_table.versions()[0]}/delivery=*"
    )
    for partition_dir in pending_dirs:
        filesystem.move_into(spark, partition_dir, feed.folder)
        job(feed, output)
    if not pending_dirs:
        # Add an empty file so the job finishes any uncommitted batch and publishes at least once.
        table.limit(0).write.mode("append").parquet(feed.folder)
        job(feed, output)
