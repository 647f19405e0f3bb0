"""Relational warehouse access through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str] | None = None,
    predicate: str | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Scan a table with projection and predicate; a numeric partition column splits the read."""
    query = f"(SELECT {', '.join(columns) if columns else '*'} FROM {table}{' WHERE ' + predicate if predicate else ''}) t"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()


def load_warehouse(df: DataFrame, url: str, table: str, batch_size: int = 10_000, properties: dict | None = None) -> None:
    """Append rows to a warehouse table in JDBC batches."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
