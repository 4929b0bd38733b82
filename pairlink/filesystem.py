"""File operations that PySpark lacks, implemented with the Hadoop FileSystem API."""

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"Output folder already exists: {path}")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def move_into(spark: SparkSession, path: str, target_dir: str) -> None:
    """Move a file or directory into ``target_dir``, which is created if needed."""
    fs, source = _resolve_path(spark, path)
    _, target = _resolve_path(spark, f"{target_dir}/{source.getName()}")
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"Could not move {path} into {target_dir}")


def get_file_sizes(df: DataFrame, max_files: int) -> list[int]:
    """Return each input file's size in bytes, or ``[]`` if there are more than ``max_files``."""
    spark = df.sparkSession
    # DataFrame.inputFiles would copy an unbounded list to Python, one path at a time.
    uris = df._jdf.inputFiles()
    if len(uris) > max_files:
        return []
    resolved_paths = (
        _resolve_path(spark, spark._jvm.java.net.URI(uri)) for uri in uris
    )
    return [
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    ]


def _resolve_path(spark: SparkSession, path):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
