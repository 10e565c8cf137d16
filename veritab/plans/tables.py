"""The financial-statement tables: names, declared schemas and loading.

Four raw datasets arrive as quarterly deliveries: ``sub`` (one row per filing),
``num`` (one row per reported number), ``tag`` (concept catalog) and ``pre``
(presentation lines), plus the ``sic`` industry lookup. Tables stored as Parquet
are read with ``read_table``; raw tab-separated deliveries go through
``veritab.sources.delimited``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, t, True) for name, t in fields])


SUB_SCHEMA = _schema(
    ("adsh", StringType()),
    ("cik", LongType()),
    ("name", StringType()),
    ("sic", IntegerType()),
    ("countryba", StringType()),
    ("stprba", StringType()),
    ("cityba", StringType()),
    ("zipba", StringType()),
    ("nciks", IntegerType()),
    ("accepted", TimestampType()),
    ("detail", IntegerType()),
    ("filed", IntegerType()),
    ("afs", StringType()),
    ("form", StringType()),
    ("period", IntegerType()),
    ("fy", IntegerType()),
    ("fp", StringType()),
    ("prevrpt", IntegerType()),
    ("instance", StringType()),
)

NUM_SCHEMA = _schema(
    ("adsh", StringType()),
    ("tag", StringType()),
    ("version", StringType()),
    ("coreg", StringType()),
    ("ddate", IntegerType()),
    ("qtrs", IntegerType()),
    ("uom", StringType()),
    ("value", DoubleType()),
    ("footnote", StringType()),
)

TAG_SCHEMA = _schema(
    ("tag", StringType()),
    ("version", StringType()),
    ("custom", IntegerType()),
    ("abstract", IntegerType()),
    ("datatype", StringType()),
    ("iord", StringType()),
    ("crdr", StringType()),
    ("tlabel", StringType()),
    ("doc", StringType()),
)

PRE_SCHEMA = _schema(
    ("adsh", StringType()),
    ("report", IntegerType()),
    ("line", IntegerType()),
    ("stmt", StringType()),
    ("inpth", IntegerType()),
    ("rfile", StringType()),
    ("tag", StringType()),
    ("version", StringType()),
    ("plabel", StringType()),
    ("negating", IntegerType()),
)

SIC_SCHEMA = _schema(
    ("sic_code", IntegerType()),
    ("industry_title", StringType()),
    ("office", StringType()),
)

SCHEMAS = {"sub": SUB_SCHEMA, "num": NUM_SCHEMA, "tag": TAG_SCHEMA, "pre": PRE_SCHEMA, "sic": SIC_SCHEMA}

# Raw datasets: short table name -> dataset folder name in the raw zone.
DATASETS = {"sub": "submission", "num": "numbers", "tag": "tag", "pre": "presentation"}
PROFILED_TABLES = ("sub", "num", "tag", "pre")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]
