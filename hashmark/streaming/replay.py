"""Replay historical data through a streaming job to backfill its table or test a change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.storage import scratch_folder
from hashmark.streaming.job import StreamingJob, read_file_stream


class ReplaySource:
    """Splits historical rows into ``deliveries`` batches of similar size by the numeric ``arrival_order``.

    Rows with the same arrival value stay together, and each delivery becomes exactly one micro-batch.
    """

    def __init__(self, df: DataFrame, arrival_order: Column, deliveries: int = 3):
        self.deliveries = deliveries
        scratch_dir = scratch_folder(df.sparkSession, "recording")
        self._waiting = scratch_dir / "waiting"
        self._landed = scratch_dir / "landed"

        quantiles = [(index + 1) / deliveries for index in range(deliveries)]
        upper_bounds = (
            df.agg(F.percentile_approx(arrival_order, quantiles, 100)).first()[0] or []
        )
        delivery_index = sum(
            ((arrival_order > bound).cast("int") for bound in upper_bounds[:-1]),
            F.lit(0),
        )
        df.withColumn("delivery", delivery_index).write.partitionBy("delivery").parquet(
            self._waiting.path
        )

        self._landed.make_folder()
        self.stream = read_file_stream(self._landed, df.schema)

    def deliver(self, index: int) -> None:
        partition_dir = self._waiting / f"delivery={index}"
        if partition_dir.exists():
            partition_dir.move_to(self._landed / str(index))


def replay(job: StreamingJob, *sources: ReplaySource) -> DataFrame:
    """Replay ``sources`` one delivery at a time and return the job's final table.

    The job stops after each delivery and resumes from its checkpoint, as a scheduled job would.
    """
    for index in range(max(source.deliveries for source in sources)):
        for source in sources:
            source.deliver(index)
        job.catch_up(*(source.stream for source in sources))
    return job.table.read()
