"""Jobs over the raw zone: read deliveries, check, profile, curate, publish.

A raw zone holds one folder of tab-separated files per dataset
(``submission``, ``numbers``, ``tag``, ``presentation``) and the industry
lookup file. Every job writes under an output root with the layout
``<root>/<dataset>/<kind>/<run_id>``; a run takes one ``run_id`` at its start and
shares it across datasets, so runs accumulate side by side and an earlier run
is never touched. Catalog tables of reports are partitioned by dataset and
run id, so they also keep every run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritab.operators.checks import Check
from veritab.operators.verify import (
    REPORT_SCHEMA,
    combine_states,
    evaluate,
    metric_state,
    split_rows,
    unmeasured,
    verification_report,
)
from veritab.plans.facts import CURATED_COLUMNS, curate_facts
from veritab.plans.profiles import column_profile, suggestions, union_all
from veritab.plans.tables import DATASETS, SCHEMAS, SIC_SCHEMA
from veritab.sources.catalog import append_partitions, refuse_existing, replace_table, run_folder, run_stamp
from veritab.sources.delimited import dataset_files, read_csv, read_tsv, write_csv, write_csv_single_file

SIC_FILE = "sic_code_industry.txt"


# Declared schema of each raw-zone dataset folder.
DATASET_SCHEMAS = {folder: SCHEMAS[table] for table, folder in DATASETS.items()}
DECLARED = "declared"


def read_dataset(spark: SparkSession, raw_root: str, dataset: str, schema=DECLARED) -> DataFrame:
    """All files of one dataset folder as one table.

    By default the dataset's declared schema is used, which skips the
    type-inference pass over the text and keeps codes such as ``02110`` as
    text; a folder with no declared schema, or ``schema=None``, infers types.
    """
    if schema == DECLARED:
        schema = DATASET_SCHEMAS.get(dataset)
    return read_tsv(spark, dataset_files(raw_root, dataset), schema)


# Curation


def publish_curated_facts(
    spark: SparkSession,
    raw_root: str,
    csv_dir: str,
    table_name: str,
    table_path: str,
) -> DataFrame:
    """Curate key facts from the raw zone into one headed CSV file and a catalog table.

    The table is written first, in parallel; the single CSV file is then
    exported from the table, so the join runs once. Returns the table.
    """
    sub = read_dataset(spark, raw_root, "submission")
    num = read_dataset(spark, raw_root, "numbers")
    sic = read_tsv(spark, f"{raw_root.rstrip('/')}/{SIC_FILE}", SIC_SCHEMA)
    refuse_existing(spark, csv_dir)
    replace_table(curate_facts(sub, num, sic), table_name, table_path)
    published = spark.table(table_name)
    write_csv_single_file(published, csv_dir, header=True)
    return published.select(*CURATED_COLUMNS)


# Verification


def verify_dataset(
    spark: SparkSession,
    raw_root: str,
    dataset: str,
    suite: Check,
    out_root: str,
    run_id: str,
    kind: str = "verification",
) -> DataFrame:
    """Verify one dataset and write its report as headerless CSV under its run folder."""
    df = read_dataset(spark, raw_root, dataset)
    report = verification_report(df, suite)
    write_csv(report, run_folder(out_root, dataset, kind, run_id), header=False)
    return report


def verify_datasets(
    spark: SparkSession,
    raw_root: str,
    suites: Mapping[str, tuple[str, Callable[[], Check]]],
    out_root: str,
    run_id: str | None = None,
    kind: str = "verification",
    table_name: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Verify several datasets, each with its own suite, under one run id.

    ``suites`` maps a dataset label to its raw-zone folder and suite. A dataset
    that cannot be read does not stop the others: its constraints are reported
    as failed, with the error. Each report goes to
    ``<out_root>/<label>/<kind>/<run_id>``; with ``table_name`` the reports are
    also added to a catalog table partitioned by dataset and run id.
    Returns ``dataset, run_id`` and the report columns.
    """
    run_id = run_id or run_stamp()
    reports = []
    for label, (folder, suite) in suites.items():
        check = suite()
        try:
            report = verification_report(read_dataset(spark, raw_root, folder), check)
        except (PySparkException, Py4JJavaError) as error:
            report = unmeasured(check, str(error).splitlines()[0]).report(spark)
        write_csv(report, run_folder(out_root, label, kind, run_id), header=False)
        reports.append(report.select(F.lit(label).alias("dataset"), F.lit(run_id).alias("run_id"), "*"))
    combined = union_all(reports)
    if table_name:
        append_partitions(
            combined.select(*REPORT_SCHEMA.fieldNames(), "dataset", "run_id"), table_name, table_path, ("dataset", "run_id")
        )
    return combined


def read_run_reports(spark: SparkSession, out_root: str, datasets, kind: str) -> DataFrame:
    """Every run's reports found under the output root: dataset, run_id and report rows."""
    frames = []
    for dataset in datasets:
        path = f"{out_root.rstrip('/')}/{dataset}/{kind}/*"
        frames.append(
            read_csv(spark, path, REPORT_SCHEMA).select(
                F.lit(dataset).alias("dataset"),
                F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2).alias("run_id"),
                *REPORT_SCHEMA.fieldNames(),
            )
        )
    return union_all(frames)


def publish_suite(
    spark: SparkSession,
    raw_root: str,
    dataset: str,
    suite: Check,
    out_root: str,
    run_id: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Verify one dataset; write the report as CSV under ``<dataset>/verification/<run_id>``.

    With ``table_name`` the report is also published as an external table in
    a sibling folder ``<dataset>/verification_table/<run_id>``.
    """
    run_id = run_id or run_stamp()
    report = verify_dataset(spark, raw_root, dataset, suite, out_root, run_id)
    if table_name:
        replace_table(report, table_name, run_folder(out_root, dataset, "verification_table", run_id))
        return spark.table(table_name)
    return report


# Profiling and suggestion


def profile_datasets(
    tables: Mapping[str, DataFrame],
    out_root: str,
    run_id: str | None = None,
) -> DataFrame:
    """Profile several datasets under one run id; write each under ``<dataset>/profile/<run_id>``."""
    run_id = run_id or run_stamp()
    frames = []
    for dataset, df in tables.items():
        prof = column_profile(df).select(F.lit(dataset).alias("dataset"), F.lit(run_id).alias("run_id"), "*")
        path = run_folder(out_root, dataset, "profile", run_id)
        prof.write.mode("errorifexists").parquet(path)
        frames.append(df.sparkSession.read.parquet(path))
    return union_all(frames)


def suggest_datasets(
    spark: SparkSession,
    raw_root: str,
    datasets,
    out_root: str,
    run_id: str | None = None,
    table_name: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Suggest constraints for every column of several datasets under one run id.

    Each dataset's ``column_name, description, code`` rows are written as
    headerless CSV under ``<dataset>/suggestion/<run_id>``. With ``table_name``
    all suggestions are also published as one catalog table. An empty dataset
    gives no suggestions and does not stop the others.
    """
    run_id = run_id or run_stamp()
    frames = []
    for dataset in datasets:
        df = read_dataset(spark, raw_root, dataset)
        # Persisted: suggestions are few (a handful per column) and are both written and returned.
        rows = suggestions(df).select("column_name", "rule", "description", "code").persist()
        path = run_folder(out_root, dataset, "suggestion", run_id)
        write_csv(rows.select("column_name", "description", "code"), path, header=False)
        frames.append(
            rows.select(F.lit(dataset).alias("dataset"), F.lit(run_id).alias("run_id"), "column_name", "rule", "description", "code")
        )
    combined = union_all(frames)
    if table_name:
        replace_table(combined, table_name, table_path)
        return spark.table(table_name)
    return combined


# Quarantine


def quarantine_split(df: DataFrame, check: Check, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write clean and quarantined rows of ``df`` in one pass; return both tables.

    Rows are written once, partitioned by ``status`` (``clean`` or
    ``quarantine``); reading one status prunes to its folder. Quarantined rows
    keep every column plus ``failed``, the sorted names of the broken constraints.
    """
    flagged = split_rows(df, check)
    status = F.when(F.size("failed") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    flagged.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    stored = df.sparkSession.read.parquet(out_dir)
    clean = stored.where(F.col("status") == "clean").select(*df.columns)
    held = stored.where(F.col("status") == "quarantine").select(*df.columns, "failed")
    return clean, held


# Incremental verification


def add_delivery_state(df: DataFrame, checks: list[Check], state_root: str, delivery: str) -> None:
    """Measure one delivery and store its mergeable metric state.

    Each measurement is stored as a new attempt of that delivery, stamped
    with the time it was stored; merging uses only the latest attempt of each
    delivery, so a rerun of a delivery replaces its earlier state in the
    merge without counting it twice, and nothing stored is deleted.
    """
    attempt = f"{run_stamp()}-{uuid.uuid4().hex[:8]}"
    state = metric_state(df, checks).select(
        "*", F.lit(delivery).alias("delivery_id"), F.current_timestamp().alias("stored_at")
    )
    state.write.mode("errorifexists").parquet(f"{state_root.rstrip('/')}/attempt={attempt}")


def latest_states(spark: SparkSession, state_root: str) -> DataFrame:
    """The latest stored state of every delivery (one row per delivery)."""
    states = spark.read.parquet(state_root)
    newest = Window.partitionBy("delivery_id").orderBy(F.col("stored_at").desc(), F.col("attempt").desc())
    return states.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")


def report_from_states(spark: SparkSession, checks: list[Check], schema, state_root: str) -> DataFrame:
    """The verification report of all stored deliveries, from their latest states alone."""
    merged = combine_states(latest_states(spark, state_root), checks, schema).first().asDict()
    return evaluate(checks, schema, merged).report(spark)


def verify_delivery(
    spark: SparkSession,
    delivery_path: str | Sequence[str],
    delivery: str,
    suite: Check,
    state_root: str,
    out_root: str,
    dataset: str = "numbers",
    run_id: str | None = None,
) -> DataFrame:
    """Verify the union of all deliveries so far while reading only the new one.

    A delivery may be several files. Its metric state is stored, all stored states are merged,
    and the report is written under ``<dataset>/verification/<run_id>``.
    """
    schema = DATASET_SCHEMAS[dataset]
    df = read_tsv(spark, delivery_path, schema)
    add_delivery_state(df, [suite], state_root, delivery)
    report = report_from_states(spark, [suite], schema, state_root)
    path = run_folder(out_root, dataset, "verification", run_id or run_stamp())
    write_csv(report, path, header=False)
    return read_csv(spark, path, REPORT_SCHEMA)
