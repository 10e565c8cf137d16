import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from veritab.plans import jobs
from veritab.plans.tables import SUB_SCHEMA
from veritab.sources import catalog, delimited
from veritab.plans.suites import submission_keys_suite

# Made-up rows with awkward text: separators, quotes, line breaks, blanks,
# non-ASCII letters, an empty string next to a NULL, and microseconds.
ODD_ROWS = [
    ("A1", 1, "comma, inside", 10, "tab\there", None, " lead", "02110", 1, dt.datetime(2020, 1, 2, 3, 4, 5, 123456), 1, 20200102, "", "10-K", None, None, None, None, None),
    ("A2", 2, 'quote "x" and \\', None, "line\nbreak", "NY", "trail ", None, None, None, 0, 20200103, None, "10-Q", 20191231, 2019, "FY", 0, "doc.xml"),
    ("A3", 3, "Ærø ÉTOILE", 20, "", "", "", "12345-6789", -1, dt.datetime(2021, 5, 6, 7, 8, 9), None, -5, "1-LAF", "8-K", None, None, None, None, None),
]


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame(ODD_ROWS, SUB_SCHEMA)


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_tsv_round_trip_with_declared_schema(spark, odd, workdir):
    delimited.write_tsv(odd.repartition(2), f"{workdir}/sub")
    back = delimited.read_tsv(spark, f"{workdir}/sub/*.csv", SUB_SCHEMA, multiline=True)
    assert multiset(back) == multiset(odd)


def test_inferred_types_keep_text_and_nulls(spark, workdir):
    df = spark.createDataFrame([(1000, "MINING ", None), (2000, "FOOD", "Office")], "sic_code int, industry_title string, office string")
    delimited.write_tsv(df.coalesce(1), f"{workdir}/sic")
    back = delimited.read_tsv(spark, f"{workdir}/sic/*.csv")
    assert [f.dataType.simpleString() for f in back.schema] == ["int", "string", "string"]
    assert multiset(back) == multiset(df)


def test_glob_without_match_fails(spark, workdir):
    with pytest.raises(AnalysisException):
        delimited.read_tsv(spark, f"{workdir}/missing/*.txt").count()


def test_csv_sink_refuses_existing_folder(spark, odd, workdir):
    path = f"{workdir}/out"
    delimited.write_csv(odd, path)
    before = sorted(os.listdir(path))
    with pytest.raises(AnalysisException):
        delimited.write_csv(odd, path)
    assert sorted(os.listdir(path)) == before
    assert multiset(delimited.read_csv(spark, path, SUB_SCHEMA)) == multiset(odd)


def test_single_file_sink(spark, odd, workdir):
    path = f"{workdir}/single"
    delimited.write_csv_single_file(odd.repartition(3), path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == ",".join(SUB_SCHEMA.fieldNames())
    assert multiset(delimited.read_csv(spark, path, SUB_SCHEMA, header=True)) == multiset(odd)


def test_catalog_table_is_replaced_at_the_given_path(spark, odd, workdir):
    catalog.replace_table(odd.limit(1), "odd_filings", f"{workdir}/first")
    catalog.replace_table(odd, "odd_filings", f"{workdir}/second")
    assert multiset(spark.table("odd_filings")) == multiset(odd)
    assert multiset(spark.read.parquet(f"{workdir}/second")) == multiset(odd)
    assert spark.read.parquet(f"{workdir}/first").count() == 1
    with pytest.raises(AnalysisException):
        catalog.replace_table(odd.limit(2), "odd_filings", f"{workdir}/first")
    assert multiset(spark.table("odd_filings")) == multiset(odd)


def test_catalog_table_is_replaced_where_it_lies(spark, odd, workdir):
    path = f"{workdir}/table"
    for rows in (odd.limit(1), odd.limit(2), odd, odd.select("adsh", "name"), odd):
        catalog.replace_table(rows, "filings_in_place", path)
        assert multiset(spark.table("filings_in_place")) == multiset(rows)
    with pytest.raises(AnalysisException):
        catalog.replace_table(odd, "other_filings", path)
    assert spark.read.parquet(path).count() == 1


def test_partitioned_reports_keep_runs(spark, odd, workdir):
    report = jobs.verification_report(odd, submission_keys_suite())
    for run in ("20200101_000000", "20200101_000001", "20200101_000002"):
        catalog.append_partitions(report.selectExpr("*", "'submission' AS dataset", f"'{run}' AS run_id"), "odd_reports", f"{workdir}/r", ("dataset", "run_id"))
    counts = {r["run_id"]: r["count"] for r in spark.table("odd_reports").groupBy("run_id").count().collect()}
    assert counts == {"20200101_000000": 2, "20200101_000001": 2, "20200101_000002": 2}


def test_header_check_rejects_misaligned_files(spark, odd, workdir):
    odd = odd.where("adsh <> 'A2'")
    folder = f"{workdir}/deliveries"
    delimited.write_tsv(odd.coalesce(1), f"{folder}/good")
    delimited.write_tsv(odd.select(*reversed(odd.columns)).coalesce(1), f"{folder}/reordered")
    delimited.write_tsv(odd.drop("instance").coalesce(1), f"{folder}/missing")
    os.makedirs(f"{folder}/blank")
    open(f"{folder}/blank/blank.csv", "w").close()
    rows, files = delimited.read_checked_files(spark, f"{folder}/*/*.csv", SUB_SCHEMA)
    flags = sorted((r["header_ok"], r["n_rows"]) for r in files.collect())
    assert flags == [(False, 0), (False, 2), (False, 2), (True, 2)]
    assert multiset(rows) == multiset(odd)


def test_run_stamp_format():
    assert catalog.run_stamp(dt.datetime(2024, 1, 2, 3, 4, 5)) == "20240102_030405"
    assert catalog.run_folder("/r/", "numbers", "verification", "x") == "/r/numbers/verification/x"
