"""The landing folder as a stream: each newly landed file is loaded once.

``landing_files`` rows arrive as a stream; every micro-batch joins its files
to their lines and runs the long or wide load on them, each file with its
own header, and writes the events and keyed messages of that batch. Files
that are neither long nor wide are written to ``unsupported``. The file
source's checkpoint makes each landed file count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.operators.file_loads import bls_file_load, imf_file_load, keyed_for_publish, to_messages
from pricetide.sources.landing import source_of

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("chosen_category", T.StringType()),
    ]
)


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Landed-file rows from the Parquet files under ``path`` as a stream."""
    return spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


@dataclass
class LandingLoad:
    """Loads each micro-batch of landed files against their lines and the catalog."""

    spark: SparkSession
    root: str
    lines: DataFrame
    catalog: DataFrame

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def process_batch(self, files: DataFrame, batch_id: int) -> None:
        names = files.select("file_name").distinct()
        batch_lines = self.lines.join(names, "file_name", "left_semi")
        events = bls_file_load(batch_lines, self.catalog).unionByName(imf_file_load(batch_lines, self.catalog))
        events.write.mode("overwrite").parquet(f"{self.path('events')}/batch_id={batch_id}")
        written = self.spark.read.schema(events.schema).parquet(f"{self.path('events')}/batch_id={batch_id}")
        messages = keyed_for_publish(to_messages(written))
        messages.write.mode("overwrite").partitionBy("topic").parquet(f"{self.path('messages')}/batch_id={batch_id}")
        unsupported = files.where(source_of(F.col("file_name")).isNull()).select("file_name", "landed_at")
        unsupported.write.mode("overwrite").parquet(f"{self.path('unsupported')}/batch_id={batch_id}")

    def run(self, stream: DataFrame) -> None:
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.path("_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def events(self) -> DataFrame:
        return self.spark.read.option("basePath", self.path("events")).parquet(self.path("events")).drop("batch_id")
