"""Read delivered CSV files into one DataFrame of lines, each paired with its file's header.

Spark's CSV reader matches columns by position and assumes one schema for all files, whereas
delivered files may reorder, add or omit columns. The files are therefore read as text here and
parsed by header name in :mod:`storepanel.sources.csv_records`.

A lines DataFrame has the columns ``file_id, file_name, header, position, line``. ``position``
identifies the file and orders its lines. Empty lines are skipped, and the first non-empty line of a
file is its header. The header is kept as a row; ``is_header`` flags it and any identical line.

Small files are read whole, so their headers need no extra pass. Large or compressed files are read
line by line, in parallel if the compression is splittable, and then joined with their headers. Both
methods produce the same lines.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    transform,
    unix_millis,
    url_decode,
    xxhash64,
)

from storepanel.functions.csv import split_fields, unquote
from storepanel.operators.joins import skew_aware_join
from storepanel.session import (
    estimated_bytes,
    clone_session,
    get_shuffle_partitions,
    shuffle_conf_for_size,
    small_file_task_conf,
)
from storepanel.sources.filesystem import SharedPath
from storepanel.sources.schemas import enforce_schema
from storepanel.sources.scratch import materialize

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A file named "17__sales.csv" is delivery 17 of "sales.csv".
DELIVERY_PREFIX_PATTERN = r"^(-?[0-9]+)__"

# File extensions that Spark recognizes as compressed text.
COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"

WHOLE_FILE_BYTES = 8 * 2**20

# The lines of an archived file are distributed across partitions in blocks of this size.
LINES_PER_BLOCK = 2_000

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Optional lookup table inside a folder that maps file_id to the original file_name, for names that
# the file system cannot represent.
ORIGINAL_NAMES_PATH = "_delivered/names.parquet"

# These settings stop Spark from splitting a file or assigning more than one file to a task.
ONE_FILE_PER_TASK_CONF = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], str(2**42)
) | {"spark.sql.files.maxPartitionNum": str(2**31 - 1)}


def read_source_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a CSV file, a folder of them, or a Parquet archive of their ``content``."""
    if not path.endswith(".parquet"):
        return read_csv_lines(spark, path)
    lines = _split_content_into_lines(_read_archive(spark, path))
    return lines.repartition(get_shuffle_partitions(spark), "file_id", "position.block")


def list_source_files(spark: SparkSession, path: str) -> DataFrame:
    """List each file's ``file_id``, ``file_name`` and ``file`` (join key for ``position.file``)."""
    if path.endswith(".parquet"):
        return _read_archive(spark, path).drop("content")
    # Spark lists empty files but returns no rows for them, so take them from its file index.
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    all_files = spark.createDataFrame(
        pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
    )
    non_empty_files = files.select(
        _file_uri().alias("uri"), _file_modified_millis().alias("modified")
    )
    return all_files.join(non_empty_files, "uri", "left").select(
        _file_identity_columns(col("uri"), col("modified"))
    )


def restore_original_file_names(df: DataFrame, path: str) -> DataFrame:
    """Replace ``file_name`` with the original name recorded in the folder ``path``, if any."""
    spark = df.sparkSession
    names_path = f"{path}/{ORIGINAL_NAMES_PATH}"
    if (
        not SharedPath(spark, path).is_folder()
        or not SharedPath(spark, names_path).exists()
    ):
        return df
    original_names = spark.read.parquet(names_path).select(
        "file_id", col("file_name").alias("delivered")
    )
    joined_df = skew_aware_join(df, original_names, ["file_id"], "left")
    return joined_df.withColumn("file_name", coalesce("delivered", "file_name")).select(
        df.columns
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a CSV file or a folder of them, scaling the task count with input size."""
    session = clone_session(spark, small_file_task_conf(spark))
    files = session.read.load(path, "binaryFile", recursiveFileLookup=True)
    for key, value in shuffle_conf_for_size(spark, estimated_bytes(files)).items():
        session.conf.set(key, value)
    lines = _split_content_into_lines(_select_small_files(files))
    if files.filter(_is_large_file()).isEmpty():
        return lines
    return lines.union(_read_large_file_lines(spark, [path]))


def stream_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream files as they arrive in a folder; pass each batch to :func:`read_batch_lines`."""
    files = spark.readStream.load(
        folder, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True, **options
    )
    large_files = files.filter(_is_large_file()).select(col("path").alias("large_path"))
    return _select_small_files(files).unionByName(large_files, allowMissingColumns=True)


def read_batch_lines(files: DataFrame) -> DataFrame:
    """Read the lines of one micro-batch from :func:`stream_files`."""
    lines = _split_content_into_lines(files)
    # Safe to collect: a batch has a bounded number of files, and only large-file paths are fetched.
    large_paths = [
        row.large_path for row in files.select("large_path").dropna().collect()
    ]
    if not large_paths:
        return lines
    return lines.union(
        _read_large_file_lines(files.sparkSession, list(map(_escape_glob, large_paths)))
    )


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    return enforce_schema(spark.read.parquet(path), "sales_files").withColumn(
        "file", col("file_id")
    )


def _is_large_file() -> Column:
    is_compressed = col("_metadata.file_name").rlike(COMPRESSED_SUFFIX_PATTERN)
    return is_compressed | (col("_metadata.file_size") > WHOLE_FILE_BYTES)


def _file_uri() -> Column:
    """Return the URI of the file being read, normalized to match ``DataFrame.inputFiles``."""
    return regexp_replace("_metadata.file_path", "^file:/+", "file:///")


def _file_modified_millis() -> Column:
    return unix_millis("_metadata.file_modification_time")


def _file_identity_columns(uri: Column, modified_millis: Column) -> list[Column]:
    """Build the ``file_id``, ``file_name`` and ``file`` columns.

    ``file`` is a hash of the URI, so it distinguishes files with the same ID and name. If the name
    has no delivery number, ``file_id`` falls back to the modification time in milliseconds, which
    also orders files by arrival.
    """
    base_name = url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))
    delivery_number = regexp_extract(base_name, DELIVERY_PREFIX_PATTERN, 1).try_cast(
        "long"
    )
    return [
        coalesce(delivery_number, modified_millis).alias("file_id"),
        regexp_replace(base_name, DELIVERY_PREFIX_PATTERN, "").alias("file_name"),
        xxhash64(uri).alias("file"),
    ]


def _select_small_files(files: DataFrame) -> DataFrame:
    content = col("content").cast("string")
    return files.filter(~_is_large_file()).select(
        *_file_identity_columns(_file_uri(), _file_modified_millis()), content
    )


def _split_content_into_lines(files: DataFrame) -> DataFrame:
    text = regexp_replace("content", f"^{BYTE_ORDER_MARK}", "")
    lines = array_remove(split(text, r"\r?\n|\r\z"), "")
    return _select_line_columns(
        files.select("file_id", "file_name", "file", lines.alias("lines"))
        .withColumn("first_line", get("lines", 0))
        .withColumn("header", _parse_header(col("first_line")))
        .select("*", posexplode_outer("lines").alias("index", "line"))
        .filter(col("index") >= 0)
        .withColumn("block", floor(col("index") / LINES_PER_BLOCK))
    )


def _read_large_file_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    def read_text_lines(session: SparkSession, *extra_columns: Column) -> DataFrame:
        text_df = session.read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        ).filter(_is_large_file())
        line = regexp_replace("value", r"\r\z", "").alias("line")
        return text_df.filter(~col("value").isin("", "\r")).select(
            "_metadata.file_path", line, *extra_columns
        )

    def take_first_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch[:1] for batch in islice(batches, 1))

    # Each header task stops after its file's first batch, so only the second pass is a full scan.
    header_scan = read_text_lines(
        clone_session(spark, ONE_FILE_PER_TASK_CONF),
        *_file_identity_columns(_file_uri(), _file_modified_millis()),
    )
    headers = materialize(
        header_scan.mapInArrow(take_first_row, header_scan.schema)
        .withColumnRenamed("line", "first_line")
        .withColumn("header", _parse_header(col("first_line")))
    )
    lines = read_text_lines(
        spark,
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("index"),
    )
    return _select_line_columns(
        skew_aware_join(lines, headers, ["file_path"], spread_by=["block", "index"])
    )


def _select_line_columns(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_id",
        "file_name",
        "header",
        struct("file", "block", "index").alias("position"),
        "line",
        (col("line") == col("first_line")).alias("is_header"),
    )


def _parse_header(line: Column) -> Column:
    return transform(split_fields(line), unquote)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return "".join(f"\\{char}" if char in "*?[]{}\\" else char for char in path)
