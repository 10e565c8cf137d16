"""Jobs over a raw zone, checked by the rows they return and the files they write."""

import os

import pytest
from fixtures import EXPECTED_FACTS, rows, tables

from veritab import verify
from veritab.operators.profile import histogram_candidates_of
from veritab.plans import jobs, profiles, suites
from veritab.plans.tables import DATASETS
from veritab.sources.delimited import write_tsv


@pytest.fixture()
def raw_zone(spark, workdir):
    t = tables(spark)
    for table, dataset in DATASETS.items():
        folder = f"{workdir}/raw/{dataset}"
        write_tsv(t[table].coalesce(1), folder)
        for name in os.listdir(folder):
            if name.startswith("part-"):
                os.rename(f"{folder}/{name}", f"{folder}/{name}.txt")
    t["sic"].toPandas().to_csv(f"{workdir}/raw/{jobs.SIC_FILE}", sep="\t", index=False)
    return f"{workdir}/raw"


def test_curated_facts_are_published_or_nothing_changes(spark, raw_zone, workdir):
    got = jobs.publish_curated_facts(spark, raw_zone, f"{workdir}/csv", "key_facts", f"{workdir}/table")
    expected = sorted(EXPECTED_FACTS, key=repr)
    assert rows(got) == expected
    assert rows(spark.read.parquet(f"{workdir}/table")) == expected
    parts = [name for name in os.listdir(f"{workdir}/csv") if name.startswith("part-")]
    with open(f"{workdir}/csv/{parts[0]}", encoding="utf-8") as file:
        assert len(parts) == 1 and len(file.readlines()) == len(expected) + 1
    with pytest.raises(FileExistsError):
        jobs.publish_curated_facts(spark, raw_zone, f"{workdir}/csv", "key_facts", f"{workdir}/other")
    assert not os.path.exists(f"{workdir}/other") and rows(spark.table("key_facts")) == expected


def test_unreadable_dataset_does_not_stop_the_others(spark, raw_zone, workdir):
    named = {"submission": ("missing", suites.submission_keys_suite), "numbers": ("numbers", suites.number_keys_suite)}
    report = jobs.verify_datasets(spark, raw_zone, named, f"{workdir}/out", run_id="r1")
    failed = report.where("dataset = 'submission'").collect()
    assert [r["constraint_status"] for r in failed] == ["Failure"] * 2
    assert all("missing" in r["constraint_message"] for r in failed)
    expected = verify(tables(spark)["num"], suites.number_keys_suite()).rows
    assert rows(report.where("dataset = 'numbers'").drop("dataset", "run_id")) == sorted(expected, key=repr)
    assert os.path.exists(f"{workdir}/out/numbers/verification/r1/_SUCCESS")


def test_publish_suite_writes_the_report_as_a_table(spark, raw_zone, workdir):
    got = jobs.publish_suite(spark, raw_zone, "numbers", suites.number_keys_suite(), f"{workdir}/out", "r1", "number_report")
    expected = sorted(verify(tables(spark)["num"], suites.number_keys_suite()).rows, key=repr)
    assert rows(got) == expected
    assert rows(spark.read.parquet(f"{workdir}/out/numbers/verification_table/r1")) == expected


def test_suggestions_of_several_datasets(spark, raw_zone, workdir):
    got = jobs.suggest_datasets(spark, raw_zone, ("submission", "numbers"), f"{workdir}/out", run_id="r1")
    found = {(r["dataset"], r["column_name"], r["rule"]) for r in got.collect()}
    assert {("submission", "adsh", "complete"), ("numbers", "ddate", "completeness_bound"), ("numbers", "qtrs", "non_negative")} <= found
    assert ("numbers", "ddate", "complete") not in found and ("submission", "nciks", "non_negative") not in found


def test_text_is_not_read_only_to_find_columns_with_few_values(spark, raw_zone, workdir, monkeypatch):
    monkeypatch.setattr("pyspark.sql.functions.bitmap_construct_agg", None)  # what such a pass would need
    got = jobs.suggest_datasets(spark, raw_zone, ("submission",), f"{workdir}/out", run_id="r1")
    stored = spark.read.options(escape='"').csv(f"{workdir}/out/submission/suggestion/r1")
    assert rows(stored) == rows(got.select("column_name", "description", "code"))


def test_quarantine_parts_every_row(spark, workdir):
    num = tables(spark)["num"]
    clean, held = jobs.quarantine_split(num, suites.number_keys_suite(), f"{workdir}/split")
    assert rows(clean) == rows(num.where("ddate is not null and uom is not null"))
    assert {(r["adsh"], tuple(r["failed"])) for r in held.collect()} == {
        ("A4", ("complete_ddate", "complete_qtrs")),
        ("A9", ("complete_uom",)),
    }


def test_reports_of_an_empty_table_list_every_column(spark):
    empty = tables(spark)["num"].limit(0)
    assert rows(profiles.min_max(empty)) == [(c, None, None) for c in ("ddate", "qtrs", "value")]
    assert rows(profiles.numeric_stats(empty)) == [(c, 0, *[None] * 5) for c in ("ddate", "qtrs", "value")]
    assert rows(profiles.quantiles(empty)) == [(c, None, None, None) for c in ("ddate", "qtrs", "value")]
    assert {tuple(r)[1:] for r in profiles.inferred_types(empty).collect()} == {(0, 0, 0, 0, "Unknown")}
    assert rows(profiles.distinct_exact(empty)) == sorted((c, 0, 0) for c in empty.columns)
    assert rows(profiles.distinct_approx(empty)) == sorted((c, 0) for c in empty.columns)


def test_column_at_the_histogram_limit_is_kept(spark):
    df = spark.range(5000).selectExpr("cast(id % 120 as string) as few", "cast(id as string) as many")
    assert histogram_candidates_of(df, ("string",)) == ["few"]


def test_compliance_lists_constraints_on_absent_columns(spark):
    got = {r["constraint"]: (r["n_rows"], r["n_passing"], r["share"]) for r in suites.compliance_shares(tables(spark)["tag"], suites.tags_suite()).collect()}
    assert len(got) == 3 and list(got.values()).count((4, None, None)) == 2
