"""Guide call files ingested as a stream into a running table of kept calls.

Call files land in a folder as the sequencer's caller finishes each sample.
A file-source stream picks up every new file once, applies the same read and
UMI limits as the batch filter and appends the kept lines to a Parquet table
partitioned by sample.  The stream's checkpoint records which files were
committed, and the file sink's log records which output files belong to the
table, so a restart after a crash resumes where the last committed batch
ended: no line is lost and none is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guidescope.operators.guides import filter_guide_calls

CALL_SCHEMA = "sample string, line_no long, cell string, barcode string, read_count long, umi_count long"


def kept_calls_stream(
    spark: SparkSession, folder: str, *, file_glob: str = "*.parquet", max_files_per_batch: int = 64,
    min_umi: int = 3, min_reads: int = 100,
) -> DataFrame:
    """A streaming frame of the kept call lines of the Parquet call files arriving in ``folder``."""
    calls = (
        spark.readStream.schema(CALL_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(folder)
    )
    return filter_guide_calls(calls, min_umi, min_reads)


def ingest_guide_calls(
    spark: SparkSession, folder: str, table_path: str, checkpoint_path: str, *, file_glob: str = "*.parquet",
    max_files_per_batch: int = 64,
) -> DataFrame:
    """Append the kept lines of every call file not yet ingested, then return the whole table.

    Runs the stream until the files present at the start are processed
    (``availableNow``), so it suits scheduled runs as well as a resumed one.
    """
    stream = kept_calls_stream(spark, folder, file_glob=file_glob, max_files_per_batch=max_files_per_batch)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("sample")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_path)
    )
    query.awaitTermination()
    return read_ingested(spark, table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of an ingested call table, in the call table's column order."""
    return spark.read.schema(CALL_SCHEMA).parquet(table_path).select(
        "sample", "line_no", "cell", "barcode", "read_count", "umi_count"
    )
