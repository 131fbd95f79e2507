"""Layer storage: CSV and Parquet readers and writers.

Paths go through Hadoop's FileSystem API, so local disks, HDFS and object
stores behave alike. Parquet is the source of truth of each layer; its CSV
copy is exported from the Parquet just written, so the plan runs once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that make a layer's CSV copy round-trip exactly: quotes are
# doubled rather than backslash-escaped, spaces around values are kept,
# timestamps keep microseconds and values may span lines.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Names of the data files directly in ``folder`` ending in ``suffix``."""
    p, fs = _jvm_path(spark, folder)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and name.endswith(suffix) and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders directly in ``folder``, sorted."""
    p, fs = _jvm_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def create_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file; an existing file is an error, never overwritten.

    The file appears under its name only when it is complete.
    """
    target, fs = _jvm_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    folder, _, name = path.rpartition("/")
    p, _ = _jvm_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(p, target):
        raise FileExistsError(path)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def input_version(df: DataFrame) -> str:
    """A text that changes when a file of the table ``df`` is added, replaced or removed.

    For a table read from files it is made from their names, sizes and times, without reading their rows;
    for any other, from the rows.
    """
    try:
        df = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    except AnalysisException:
        pass  # not read from files
    state = df.agg(F.count("*"), F.sum(F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)).cast("decimal(38,0)"))).first()
    return f"{state[0]} {state[1]}"


def csv_header(spark: SparkSession, path: str, **options) -> list[str]:
    """The column names of a header CSV file, in order; no types are inferred."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"CSV input not found: {path}")
    return spark.read.options(header="true").options(**options).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """Read header CSV; infer types unless a schema is given.

    A missing path raises ``FileNotFoundError`` on any file system. With a
    schema, the header must match it by name (``enforceSchema=false``).
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"CSV input not found: {path}")
    reader = spark.read.options(header="true")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.options(**options).csv(path)


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a layer written by ``write_layer``.

    Parquet layers may be partitioned; give the known schema so partition
    values read back as strings (digit-only labels stay text, empty labels
    are NULL). CSV layers read every ``.csv`` file of the folder and fail
    with ``FileNotFoundError`` when it holds none.
    """
    if fmt == "parquet":
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            return reader.parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                raise FileNotFoundError(f"layer not found: {path}") from exc
            raise
    if fmt == "csv":
        if not list_files(spark, path, ".csv"):
            raise FileNotFoundError(f"no .csv file in {path}")
        reader = spark.read.options(**CSV_OPTIONS).option("pathGlobFilter", "*.csv")
        if schema is None:
            reader = reader.option("inferSchema", "true")
        else:
            reader = reader.schema(schema)
        return reader.csv(path)
    raise ValueError(f"unknown format {fmt!r}")


def write_layer(df: DataFrame, path: str, fmt: str = "parquet", files: int | None = None,
                partition_by: Sequence[str] | None = None, mode: str = "overwrite",
                partition_overwrite: str | None = None) -> None:
    """Write a layer, replacing what the folder held.

    ``files=n`` writes exactly ``n`` files (a shuffle into ``n`` tasks, so the
    upstream plan stays parallel). ``partition_by`` writes one folder level
    per column after a rebalance on those columns, which adaptive execution
    splits when a partition value is hot, so no task writes a huge folder and
    no task writes thousands of tiny files. Without either, every task
    writes its own file in parallel.
    """
    if files is not None and partition_by:
        raise ValueError("choose either files or partition_by")
    if files is not None:
        df = df.repartition(files)
    elif partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if partition_overwrite:
        writer = writer.option("partitionOverwriteMode", partition_overwrite)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def export_csv_copy(spark: SparkSession, parquet_path: str, csv_path: str, schema: T.StructType,
                    files: int | None = None) -> None:
    """Write the header CSV copy of a Parquet layer from the Parquet just written.

    Reading back with ``schema`` restores the column order, so the copy has
    the layer's columns in order and the original plan is not recomputed.
    """
    write_layer(read_layer(spark, parquet_path, schema).select(*schema.fieldNames()), csv_path, "csv", files=files)


def parquet_rows(spark: SparkSession, path: str) -> int:
    """Row count of a written Parquet layer, answered from file footers without reading data pages."""
    return spark.read.parquet(path).count()
