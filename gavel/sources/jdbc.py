"""Reading accounts tables from a relational database over JDBC, in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.sources.schemas import SOURCE_SCHEMAS


def jdbc_read_options(url: str, table: str, partition_column: str, lower_bound: int,
                      upper_bound: int, num_partitions: int,
                      properties: dict[str, str] | None = None,
                      fetch_size: int = 10000) -> dict[str, str]:
    """Options for a range-partitioned JDBC read.

    Spark splits [lower_bound, upper_bound) of ``partition_column`` into
    ``num_partitions`` strides; the first stride also takes values below the
    range and NULLs and the last takes values above it, so every row is read
    exactly once whatever the bounds.
    """
    return {
        "url": url,
        "dbtable": table,
        "partitionColumn": partition_column,
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
        "numPartitions": str(num_partitions),
        "fetchsize": str(fetch_size),
        **(properties or {}),
    }


def read_jdbc_table(spark: SparkSession, name: str, url: str, db_table: str,
                    partition_column: str, lower_bound: int, upper_bound: int,
                    num_partitions: int, properties: dict[str, str] | None = None,
                    column_map: dict[str, str] | None = None) -> DataFrame:
    """Read accounts table ``name`` from ``db_table`` as its declared schema.

    ``column_map`` maps declared column names to the database's names when
    they differ. Values are cast to the declared types, so decimals keep
    four places and text is passed through unchanged.
    """
    options = jdbc_read_options(url, db_table, partition_column, lower_bound, upper_bound,
                                num_partitions, properties)
    raw = spark.read.format("jdbc").options(**options).load()
    column_map = column_map or {}
    schema = SOURCE_SCHEMAS[name]
    return raw.select(*[F.col(column_map.get(f.name, f.name)).cast(f.dataType).alias(f.name)
                        for f in schema.fields])
