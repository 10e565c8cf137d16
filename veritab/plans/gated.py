"""One run from raw filings and numbers to trusted key facts.

The run verifies both tables, holds back numbers that break the key suite or lack a
named filing, and publishes the rest. Its outputs are written first; a record of the
run, and the catalog table, then make them visible together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.operators.checks import SUCCESS
from veritab.operators.verify import split_rows, verification_report
from veritab.plans.facts import CURATED_COLUMNS, KEY_TAGS
from veritab.plans.suites import number_keys_suite, submission_keys_suite
from veritab.plans.tables import read_tables
from veritab.sources.catalog import fresh_folder, replace_table, run_folder, run_stamp, stored_paths
from veritab.sources.delimited import write_csv

NO_FILING, NO_FILER = "has filing", "filing has name"
RECORD_SCHEMA = "run_id string, n_accepted long, n_quarantined long, n_failed long, table_name string"

# Key facts of the distinct numbers that keep the key suite and have a named filing.
GATED_CURATION_SQL = """
WITH filings AS (SELECT DISTINCT adsh, name, sic FROM sub WHERE name IS NOT NULL)
SELECT sic_code, industry_title, name, adsh, tag, version, ddate, qtrs, uom, value
FROM (SELECT DISTINCT * FROM num) JOIN filings USING (adsh) LEFT JOIN (SELECT DISTINCT * FROM sic) ON sic = sic_code
WHERE version IS NOT NULL AND ddate >= 0 AND qtrs >= 0 AND uom IS NOT NULL
  AND tag IN ('Assets', 'Liabilities', 'GrossProfit', 'EarningsPerShareBasic')
"""


def judged_numbers(sub: DataFrame, num: DataFrame) -> DataFrame:
    """The distinct numbers with filer name and industry code, and in ``failed`` every reason to hold them back."""
    filings = sub.select("adsh", F.col("name").alias("filer"), F.col("sic").alias("filer_sic"), F.lit(True).alias("filed_by")).distinct()
    rows = split_rows(num.distinct(), number_keys_suite()).join(filings, "adsh", "left")
    missing = F.when(F.col("filed_by").isNull(), F.array(F.lit(NO_FILING))).when(F.col("filer").isNull(), F.array(F.lit(NO_FILER)))
    reasons = F.array_sort(F.concat("failed", F.coalesce(missing, F.array().cast("array<string>"))))
    return rows.withColumn("failed", reasons).drop("filed_by")


def gated_curation(
    sub: DataFrame, num: DataFrame, sic: DataFrame, out_root: str, table_name: str, table_path: str, run_id: str | None = None
) -> DataFrame:
    """Verify, hold back, drop repeated rows, add filer and industry, and publish key facts as a catalog table.

    Under ``out_root``, the run leaves the reports of both key suites
    (``<dataset>/verification/<run_id>``) and all distinct numbers, split into accepted
    and quarantined ones (``numbers/judged/<run_id>``, see ``quarantined``). Failed
    constraints do not stop it. A later run replaces the rows of the table; a run that
    fails before its end leaves the table and the list of ``finished_runs`` as they were.
    """
    spark, run_id = num.sparkSession, run_id or run_stamp()
    folder = run_folder(out_root, "numbers", "judged", run_id)
    status = F.when(F.size("failed") == 0, "accepted").otherwise("quarantined").alias("status")
    judged_numbers(sub, num).select("*", status).write.mode("errorifexists").partitionBy("status").parquet(folder)
    judged = spark.read.parquet(folder)
    n_failed = 0
    suites = {"submission": (sub.distinct(), submission_keys_suite()), "numbers": (judged.select(num.columns), number_keys_suite())}
    for dataset, (rows, suite) in suites.items():
        report = verification_report(rows, suite)
        n_failed += report.where(F.col("constraint_status") != SUCCESS).count()
        write_csv(report, run_folder(out_root, dataset, "verification", run_id), header=False)
    industries = sic.select("sic_code", "industry_title").distinct()
    facts = judged.where((F.col("status") == "accepted") & F.col("tag").isin(*KEY_TAGS)).withColumnRenamed("filer", "name")
    facts = facts.join(industries, F.col("filer_sic") == F.col("sic_code"), "left").select(*CURATED_COLUMNS)
    counts = {r["status"]: r["count"] for r in judged.groupBy("status").count().collect()}
    replace_table(facts, table_name, table_path)
    record = [(run_id, counts.get("accepted", 0), counts.get("quarantined", 0), n_failed, table_name)]
    spark.createDataFrame(record, RECORD_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(run_folder(out_root, "runs", "gated", run_id))
    return spark.table(table_name)


def finished_runs(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per run that went through: its rows accepted and held back, constraints failed, and table."""
    done = stored_paths(spark, run_folder(out_root, "runs", "gated", "*/_SUCCESS"))
    records = [path.rsplit("/", 1)[0] for path in done]
    return spark.read.schema(RECORD_SCHEMA).parquet(*records) if records else spark.createDataFrame([], RECORD_SCHEMA)


def quarantined(spark: SparkSession, out_root: str, run_id: str) -> DataFrame:
    """The numbers that a run held back, with all reasons in ``failed``."""
    judged = spark.read.parquet(run_folder(out_root, "numbers", "judged", run_id))
    return judged.where("status = 'quarantined'").drop("status", "filer", "filer_sic")


def gated_curation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key facts of the stored tables, published under the session's shared folder."""
    sub, num, sic = read_tables(spark, tables_dir, "sub", "num", "sic")
    out = fresh_folder(spark, "gated")
    return gated_curation(sub, num, sic, out, "trusted_key_facts", f"{out}/trusted_key_facts")
