"""Helpers shared by the streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException
from pyspark.sql.types import LongType, StructField, StructType


def file_stream(spark: SparkSession, source: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source``, read in file-name order."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def epoch_path(table: str, epoch_id: int) -> str:
    return f"{table.rstrip('/')}/epoch={epoch_id}"


def write_epoch(df: DataFrame, table: str, epoch_id: int) -> None:
    """Writes one micro-batch's rows; a replay of the batch overwrites them."""
    df.write.mode("overwrite").parquet(epoch_path(table, epoch_id))


def read_epochs(spark: SparkSession, table: str, schema: StructType,
                required: bool = False) -> DataFrame:
    """All epoch folders of a table, with the ``epoch`` column; a table without any is
    empty, or an error if it is ``required``."""
    with_epoch = StructType(list(schema.fields) + [StructField("epoch", LongType(), True)])
    try:
        return spark.read.schema(with_epoch).parquet(table)
    except AnalysisException as error:
        if required or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], with_epoch)


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an available-now query and raises its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
