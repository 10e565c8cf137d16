"""Reading tab-separated deliveries and writing comma-separated exports.

Raw datasets arrive as tab-separated ``.txt`` files with a header line, one
folder per dataset; a quarter's re-sent file simply adds more files, so a folder
is read as the concatenation of all its files, duplicates kept.

Text conventions, shared by readers and writers so that round trips are exact:

* an empty unquoted field is NULL; an empty string is written as ``""``;
* fields holding the separator, a quote or a line break are quoted, and quotes
  inside are doubled (``escape='"'``), so a trailing backslash is harmless;
* timestamps carry microseconds and their UTC offset;
* leading and trailing blanks are kept (Spark's writer trims them by default).

Reading with a declared schema skips the type-inference pass (a full extra scan
of the text) and keeps codes such as ``02110`` as text. ``enforceSchema`` is
off, so a file whose header names other columns fails instead of being read by
position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from veritab.sources.catalog import stored_paths

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

_TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Writers put NULL as an empty field and an empty string as "".
WRITE_OPTIONS = {**_TEXT_OPTIONS, "nullValue": ""}
# Spark turns every field equal to ``nullValue`` into NULL, quoted or not. With a
# marker that never occurs in text, only an unquoted empty field is NULL and a
# quoted empty field stays an empty string.
READ_OPTIONS = {**_TEXT_OPTIONS, "nullValue": "\u0000"}


def read_tsv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read tab-separated files with a header line; infer types unless ``schema`` is given.

    ``path`` may be a file, a glob such as ``<folder>/*.txt`` or a list of
    paths; a pattern that matches no file is an error. ``multiline`` allows
    quoted fields with line breaks, at the cost of reading each file in one task.
    """
    reader = spark.read.options(**READ_OPTIONS).option("sep", "\t").option("header", True)
    reader = reader.option("multiLine", multiline).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path if isinstance(path, str) else list(path))


def dataset_files(root: str, dataset: str) -> str:
    """Glob of the text files of one dataset folder in a raw zone."""
    return f"{root.rstrip('/')}/{dataset}/*.txt"


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write tab-separated part files with a header line (the raw-zone layout)."""
    df.write.options(**WRITE_OPTIONS).option("sep", "\t").option("header", True).mode(mode).csv(path)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write comma-separated part files in parallel; fail if ``path`` exists."""
    df.write.options(**WRITE_OPTIONS).option("header", header).mode("errorifexists").csv(path)


def write_csv_single_file(df: DataFrame, path: str, header: bool = True) -> None:
    """Write exactly one comma-separated part file; fail if ``path`` exists.

    ``repartition(1)`` adds one shuffle before the write instead of collapsing
    the whole upstream plan into one task the way ``coalesce(1)`` would; only
    the final write is single-threaded, which a single file demands.
    """
    df.repartition(1).write.options(**WRITE_OPTIONS).option("header", header).mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = False, multiline: bool = True) -> DataFrame:
    """Read comma-separated files written by ``write_csv`` back with their schema."""
    return (
        spark.read.options(**READ_OPTIONS)
        .option("header", header)
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def file_headers(spark: SparkSession, pattern: str, expected: Sequence[str]) -> DataFrame:
    """One row per delivered file: ``file_name``, ``file_path``, ``header_ok``, ``n_rows``.

    The header is the first line of each file: the line with the smallest
    row id in the split that starts at byte 0, found with a grouped
    aggregation, so headers of any number of files are checked in one job.
    ``n_rows`` counts the data lines after the header. A file without a line
    has a wrong header and no rows.
    """
    lines = spark.read.text(pattern).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_id"),
    )
    expected_line = "\t".join(expected)
    first_split = F.col("block_start") == 0
    header = F.min_by(F.when(first_split, F.col("value")), F.when(first_split, F.col("line_id")))
    counted = lines.groupBy("file_path", "file_name").agg(
        F.coalesce(header == expected_line, F.lit(False)).alias("header_ok"),
        (F.count(F.lit(1)) - 1).alias("n_rows"),
    )
    blank = [(path, path.rsplit("/", 1)[-1], False, 0) for path in stored_paths(spark, pattern, only_blank=True)]
    return counted.union(spark.createDataFrame(blank, counted.schema))


def read_checked_files(
    spark: SparkSession, pattern: str, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Combine only the files whose header equals ``schema``'s column names.

    Returns ``(rows, files)``: the rows of the good files parsed with the declared
    schema, and the per-file report of ``file_headers``. Files with another
    header are left out and reported, never read by position. The good files are
    chosen by a join, so any number of deliveries can be checked. Fields may not
    hold line breaks.
    """
    names = schema.fieldNames()
    files = file_headers(spark, pattern, names)
    lines = spark.read.text(pattern).select("value", F.col("_metadata.file_path").alias("file_path"))
    data = lines.where((F.col("value") != "\t".join(names)) & (F.col("value") != ""))
    options = {k: str(v).lower() if isinstance(v, bool) else v for k, v in READ_OPTIONS.items()}
    parsed = F.from_csv("value", schema.toDDL(), {**options, "sep": "\t", "mode": "FAILFAST"})
    rows = data.join(files.where("header_ok"), "file_path", "left_semi").select(parsed.alias("row")).select("row.*")
    return rows, files.select("file_name", "header_ok", "n_rows")
