"""Filesystem operations that Spark's DataFrame API does not provide.

They use the session's Hadoop configuration, so they support any location Spark can read:
HDFS, an object store or a shared mount.
"""

from __future__ import annotations

import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from py4j.java_gateway import JavaObject, is_instance_of
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    fs_path = hadoop_path(spark, path)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Bypass LocalFileSystem's checksum layer, which fails on file names containing a colon.
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.LocalFileSystem"
    ):
        fs = fs.getRawFileSystem()
    return fs, fs_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = get_filesystem_and_path(spark, path)
    return fs.exists(fs_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, fs_path = get_filesystem_and_path(spark, directory)
    if not fs.exists(fs_path):
        return []
    joined_paths = spark._jvm.String.join(
        "\0", _extract_paths(spark, fs.listStatus(fs_path))
    )
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def folders_with_data(
    spark: SparkSession, root: str, directories: Iterable[str]
) -> list[str]:
    """Filter the given directories under `root` to those with entries that Spark would read."""
    fs, _ = get_filesystem_and_path(spark, root)
    patterns = {path: f"{escape_glob(path)}/[!_.]*" for path in directories}
    return [
        path
        for path, glob in patterns.items()
        if fs.globStatus(hadoop_path(spark, glob))
    ]


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return True if it was created, False if it already existed."""
    fs, fs_path = get_filesystem_and_path(spark, path)
    return fs.createNewFile(fs_path)


def list_files(
    spark: SparkSession, directory: str, file_filter: Callable[[DataFrame], DataFrame]
) -> Iterator[tuple[str, datetime]]:
    """Yield the name and modification time of each matching file in a directory.

    Includes the empty and hidden files that Spark skips. `file_filter` filters a DataFrame with the
    file names in its `path` column. That DataFrame is built within the JVM, so excluded files are
    never transferred to Python.
    """
    fs, fs_path = get_filesystem_and_path(spark, directory)
    statuses = fs.listStatus(fs_path)
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths_jdf = spark._jsparkSession.createDataset(
        _extract_paths(spark, statuses), encoder
    ).toDF()
    # Coalescing a local relation preserves row order, so the IDs are indexes into `statuses`.
    names_df = (
        DataFrame(paths_jdf, spark)
        .coalesce(1)
        .selectExpr(
            "substring_index(value, '/', -1) AS path",
            "monotonically_increasing_id() AS place",
        )
    )
    for row in file_filter(names_df).toLocalIterator():
        if (status := statuses[row.place]).isFile():
            yield row.path, _EPOCH + timedelta(
                milliseconds=status.getModificationTime()
            )


def copy_files(
    spark: SparkSession, src: str, names: Sequence[str], dst: str
) -> dict[str, str]:
    """Copy files to a new directory on the executors, and map each name to its copy's UUID name."""
    src_uri = arrow_uri(spark, src)
    dst_uri = arrow_uri(spark, dst)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (src_fs, src_dir), (dst_fs, dst_dir) = map(
            FileSystem.from_uri, (src_uri, dst_uri)
        )
        dst_fs.create_dir(dst_dir)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            dst_name = uuid.uuid4().hex
            with src_fs.open_input_file(f"{src_dir}/{name}") as src_file:
                with dst_fs.open_output_stream(f"{dst_dir}/{dst_name}") as dst_file:
                    shutil.copyfileobj(src_file, dst_file)
            yield pa.record_batch({"name": [name], "copy": [dst_name]})

    names_df = spark.createDataFrame(pa.table({"name": names})).repartition(len(names))
    return dict(
        names_df.mapInArrow(copy_partition, "name string, copy string").collect()
    )


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path as Spark would, and return a URI that Arrow can open on any executor."""
    fs, fs_path = get_filesystem_and_path(spark, path)
    return re.sub(r"^s3a:", "s3:", fs.makeQualified(fs_path).toUri().toASCIIString())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _extract_paths(spark: SparkSession, statuses: JavaObject) -> JavaObject:
    """Convert file statuses to a Java list of path strings in a constant number of JVM calls."""
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    iterators = getattr(spark._jvm, "org.apache.commons.collections4.IteratorUtils")
    transformers = getattr(
        spark._jvm, "org.apache.commons.collections4.TransformerUtils"
    )
    to_string = transformers.stringValueTransformer()
    return iterators.toList(
        iterators.transformedIterator(iterators.getIterator(paths), to_string)
    )
