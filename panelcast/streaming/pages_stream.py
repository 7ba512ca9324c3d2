"""Continuous ingest of landed indicator pages.

The pages table is read as a file stream; each micro-batch is flattened with
the same stateless function as the batch ingest and written, together with
the batch's quarantined payloads, under a folder named by the batch id.  The
checkpoint records which files were consumed and which batch committed, and a
replayed batch overwrites its own folder, so a stop and restart neither loses
nor duplicates a payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.pages import flatten_pages, page_quarantine
from panelcast.sources.tables import SCHEMAS


def start_page_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    source_glob: str | None = None,
):
    """Start the stream; returns the StreamingQuery.

    ``source_glob`` limits the watched folder to matching file names.
    """
    reader = spark.readStream.schema(SCHEMAS["indicator_pages"])
    if source_glob:
        reader = reader.option("pathGlobFilter", source_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        flatten_pages(batch).write.mode("overwrite").parquet(f"{out_dir}/rows/batch={batch_id}")
        page_quarantine(batch).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")

    writer = pages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_table_stream(spark: SparkSession, path: str, out_dir: str, checkpoint_dir: str):
    """Stream a pages table that is either a folder of part files or a single file."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jvm_path)
    if status.isDirectory():
        return start_page_stream(spark, path, out_dir, checkpoint_dir)
    folder, name = path.rsplit("/", 1)
    return start_page_stream(spark, folder, out_dir, checkpoint_dir, source_glob=name)


def read_stream_output(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = spark.read.parquet(f"{out_dir}/rows").drop("batch")
    quarantine = spark.read.parquet(f"{out_dir}/quarantine").drop("batch")
    return rows, quarantine
