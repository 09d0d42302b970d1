"""Sinks that refuse to overwrite and write small tables as one file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources.schemas import METRICS_SCHEMA

# Without the success marker the folder holds exactly one data file.
_NO_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small table (metrics, reports) as one CSV file with a header.

    The write fails if ``path`` exists and leaves it untouched.  ``coalesce(1)``
    funnels every row through one task, so this is only for tables whose size
    is bounded by the report, never by the data.
    """
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option(_NO_MARKER, "false")
        .csv(path)
    )


def read_metrics_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a metrics CSV written by :func:`write_single_csv`."""
    return spark.read.schema(METRICS_SCHEMA).option("header", True).csv(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a table as Parquet; fails if ``path`` exists."""
    df.write.mode("errorifexists").option(_NO_MARKER, "false").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-compatible store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a written folder (hidden and marker files skipped)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return sorted(n for n in names if not n.startswith((".", "_")))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.isFile(hadoop_path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def file_versions(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Path, size and modification time of every file that ``path`` holds."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [(s.getPath().toString(), int(s.getLen()), int(s.getModificationTime())) for s in fs.listStatus(hadoop_path)]
    return tuple(sorted(found))
