"""Streaming source and sink helpers: a file landing zone and a ``foreachBatch`` writer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.schemas import Schema, conform_to_schema, to_ddl
from tallymart.storage.files import make_dirs
from tallymart.storage.tables import Table


@dataclass(frozen=True)
class LandingZone:
    """A shared directory for incoming Parquet files with a declared schema."""

    spark: SparkSession
    folder: str
    schema: Schema

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read the landing zone as a stream, optionally limiting the size of each micro-batch."""
        make_dirs(self.spark, self.folder)
        options = (
            {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
        )
        return (
            self.spark.readStream.schema(to_ddl(self.schema))
            .options(**options)
            .parquet(self.folder)
        )

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the landing zone, cast to its schema."""
        conform_to_schema(df, self.schema).write.mode("append").parquet(self.folder)

    def replay(
        self,
        df: DataFrame,
        order_by: str,
        writer: DataStreamWriter,
        num_batches: int = 3,
    ) -> None:
        """Backfill a job that reads this landing zone, splitting ``df`` into roughly equal batches by ``order_by``.

        The ``order_by`` column must not contain nulls. As in a scheduled run, the job stops after each batch and
        resumes from its checkpoint for the next.
        """
        fractions = [step / num_batches for step in range(1, num_batches + 1)]
        quantiles = (
            df.agg(
                F.percentile_approx(order_by, fractions, 100).cast("array<string>")
            ).first()[0]
            or []
        )
        bounds = [
            F.lit(quantile).cast(self.schema[order_by])
            for quantile in dict.fromkeys(quantiles[:-1])
        ]
        for lower, upper in pairwise([None, *bounds, None]):
            batch = df if lower is None else df.where(F.col(order_by) > lower)
            self.deliver(
                batch if upper is None else batch.where(F.col(order_by) <= upper)
            )
            process_available(writer)


def process_available(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def build_foreach_batch_writer(
    table: Table,
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``batch_fn`` with each batch and its id. A restart may replay the last batch.

    The checkpoint is stored in the table's layer, because batch ids are only valid for this copy of the table.
    """
    checkpoint = f"{table.layer.location}/_streams/{table.name}"
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
    )
