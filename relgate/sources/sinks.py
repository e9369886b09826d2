"""Writing results as Parquet tables and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any file system that Spark can reach."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and return the written table.

    The default mode refuses to replace an existing table, so a job never
    overwrites a table it may be reading.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
