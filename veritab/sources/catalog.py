"""Publishing results as catalog tables and keeping every run's output apart."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

RUN_STAMP_FORMAT = "%Y%m%d_%H%M%S"


def run_stamp(now: _dt.datetime | None = None) -> str:
    """A ``yyyyMMdd_HHmmss`` run id in UTC; take one per run and share it across datasets."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime(RUN_STAMP_FORMAT)


def run_folder(root: str, dataset: str, kind: str, run_id: str) -> str:
    """``<root>/<dataset>/<kind>/<run_id>``: where one run's output of one dataset goes."""
    return f"{root.rstrip('/')}/{dataset}/{kind}/{run_id}"


def stored_paths(spark: SparkSession, pattern: str, only_blank: bool = False) -> list[str]:
    """Files and folders that match ``pattern``, in name order, in any store that Spark can read.

    With ``only_blank``, just the files without content, which Spark's readers pass over.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or ()
    return sorted(s.getPath().toString() for s in found if not only_blank or (s.isFile() and s.getLen() == 0))


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Fail if ``path`` holds something, before a job changes anything else."""
    if stored_paths(spark, path):
        raise FileExistsError(f"{path} exists already")


def table_location(spark: SparkSession, name: str) -> tuple[str, str]:
    """Type (``MANAGED`` or ``EXTERNAL``) and folder of a catalog table."""
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    return details["Type"], details["Location"]


def replace_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> None:
    """Create the external table ``name`` at ``path``, or let it hold the rows of ``df`` from now on.

    Nothing stored is deleted: where the table already lies at ``path``, its new rows
    are written to a folder beside it, and the table is pointed there. It changes only
    after all rows are written, and while the columns stay the same, readers find it at
    any time. A path that holds anything else is refused, and so is a managed table of
    that name, since replacing it would delete its rows.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists:
        kind, location = table_location(spark, name)
        if kind == "MANAGED":
            raise ValueError(f"{name} is a managed table and is not replaced")
        own = stored_paths(spark, path)
        if own and (location == own[0] or location.startswith(f"{own[0]}-version-")):
            path = f"{path.rstrip('/')}-version-{run_stamp()}-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).mode("errorifexists").save(path)
    if exists and [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in df.schema]:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=df.schema)


def append_partitions(df: DataFrame, name: str, path: str, partition_by: tuple[str, ...], fmt: str = "parquet") -> None:
    """Add ``df``'s rows to the external table ``name`` at ``path``, partitioned by ``partition_by``.

    The first call creates the table; later calls append, and fail if the table
    lies elsewhere. Runs carry unique run ids, so each run adds its own
    partitions and earlier runs stay untouched.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.write.format(fmt).option("path", path).partitionBy(*partition_by).mode("errorifexists").saveAsTable(name)
        return
    location = table_location(spark, name)[1]
    if stored_paths(spark, location) != stored_paths(spark, path):
        raise ValueError(f"{name} lies at {location}, not at {path}")
    columns = spark.table(name).columns
    df.select(*columns).write.insertInto(name, overwrite=False)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Every executor can read and write there, so intermediate tables survive
    the loss of the executor that wrote them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output folder")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/veritab/{label}-{run_stamp()}-{uuid.uuid4().hex[:8]}"
