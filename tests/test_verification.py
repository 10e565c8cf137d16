import pytest
from fixtures import tables
from hypothesis import given, settings
from hypothesis import strategies as st

from veritab import Check, CheckLevel, verify
from veritab.operators.verify import combine_states, evaluate, metric_state, split_rows
from veritab.plans import suites


def status_list(result):
    return [row[4] for row in result.rows]


def test_submission_suite_on_fixture(spark):
    result = verify(tables(spark)["sub"], suites.submissions_suite())
    # nciks complete, nciks non-negative, name, accepted, detail, filed non-negative, afs, zipba
    assert status_list(result) == ["Success", "Failure", "Success", "Success", "Success", "Success", "Failure", "Failure"]
    assert result.status == "Error"
    assert {row[2] for row in result.rows} == {"Error"}
    assert result.rows[1][5] == "Value: 0.75 does not meet the constraint requirement!"


def test_missing_column_fails_and_others_still_run(spark):
    result = verify(tables(spark)["tag"], suites.tags_suite())
    assert [r[4] for r in result.rows] == ["Failure", "Failure", "Failure"]
    assert result.rows[0][3] == "CompletenessConstraint(Completeness(nciks,None))"
    assert result.rows[0][5] == "Input data does not include column nciks!"
    assert result.rows[1][5] == "Input data does not include column nciks!"
    assert result.rows[2][5].startswith("Value: 0.75")


def test_presentation_min_max(spark):
    result = verify(tables(spark)["pre"], suites.presentation_suite())
    assert [r[3] for r in result.rows[:2]] == ["MinimumConstraint(Minimum(report,None))", "MaximumConstraint(Maximum(report,None))"]
    assert [r[4] for r in result.rows] == ["Failure", "Success", "Failure"]
    assert result.rows[0][5] == "Value: 1.0 does not meet the constraint requirement!"


def test_numbers_suites_on_fixture(spark):
    num = tables(spark)["num"]
    assert status_list(verify(num, suites.numbers_suite())) == ["Failure", "Success", "Success", "Failure", "Failure"]
    assert status_list(verify(num, suites.number_keys_suite())) == [
        "Success", "Success", "Success", "Failure", "Success", "Failure", "Success", "Failure",
    ]


def test_labels(spark):
    labels = [r[3] for r in verify(tables(spark)["sub"], suites.submissions_suite()).rows]
    assert labels[0] == "CompletenessConstraint(Completeness(nciks,None))"
    assert labels[1].startswith("ComplianceConstraint(Compliance(nciks is non-negative")
    assert labels[6].startswith("ComplianceConstraint(Compliance(afs contained in 1-LAF,4-NON,2-ACC,5-SML,3-SRA")


def test_empty_table_fails_everything(spark):
    empty = tables(spark)["sub"].limit(0)
    result = verify(empty, suites.submissions_suite())
    assert status_list(result) == ["Failure"] * 8
    assert all(r[5] for r in result.rows)


def test_min_of_text_column_fails_alone(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "s string, n int")
    check = Check(CheckLevel.WARNING, "types").has_min("s", lambda v: v >= 0).has_min("n", lambda v: v == 1)
    result = verify(df, check)
    assert status_list(result) == ["Failure", "Success"]
    assert "numeric" in result.rows[0][5]
    assert result.rows[0][2] == "Warning"


def test_all_null_minimum_is_undefined(spark):
    df = spark.createDataFrame([(None,), (None,)], "n int")
    result = verify(df, Check(CheckLevel.ERROR, "x").has_max("n", lambda v: True))
    assert status_list(result) == ["Failure"]
    assert "no non-NULL" in result.rows[0][5]


def test_contained_in_compares_text_of_numbers(spark):
    df = spark.createDataFrame([(1,), (4,), (None,), (0,), (-1,)], "qtrs int")
    check = Check(CheckLevel.ERROR, "q").is_contained_in("qtrs", ["1", "2", "3", "4"])
    row = verify(df, check).rows[0]
    assert row[4] == "Failure" and row[5] == "Value: 0.6 does not meet the constraint requirement!"


def test_contained_in_is_exact_and_nan_is_present(spark):
    df = spark.createDataFrame([("H",), ("h",), (" H",), ("",), (None,)], "rfile string")
    assert verify(df, Check("Error", "c").is_contained_in("rfile", ["H"])).rows[0][5].startswith("Value: 0.4")
    nan = spark.createDataFrame([(float("nan"),), (None,)], "v double")
    result = verify(nan, Check("Error", "c").is_complete("v").is_non_negative("v"))
    assert status_list(result) == ["Failure", "Success"]
    assert result.rows[0][5].startswith("Value: 0.5")


def test_non_negative_on_text_reads_numbers(spark):
    df = spark.createDataFrame([("1",), ("2.5",), (None,), ("x",), ("-3",)], "t string")
    row = verify(df, Check("Error", "c").is_non_negative("t")).rows[0]
    assert row[5].startswith("Value: 0.6")


def test_awkward_column_names(spark):
    df = spark.createDataFrame([("O'Neil", 1), (None, 2)], "`a.b c` string, n int")
    result = verify(df, Check("Error", "c").is_complete("a.b c").is_contained_in("a.b c", ["O'Neil"]))
    assert status_list(result) == ["Failure", "Success"]


def test_fused_metrics_equal_separate_runs(spark):
    sub = tables(spark)["sub"]
    suite = suites.submissions_suite()
    fused = verify(sub, suite).rows
    for i, constraint in enumerate(suite.constraints):
        single = verify(sub, Check(suite.level, suite.description, (constraint,))).rows[0]
        assert single[3:] == fused[i][3:]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 5)), st.sampled_from(["1-LAF", "2-ACC", "x", None])), min_size=0, max_size=30), st.integers(1, 4))
def test_merged_state_of_slices_equals_whole(spark, data, parts):
    df = spark.createDataFrame(data, "nciks int, afs string")
    check = Check("Error", "c").is_complete("nciks").is_non_negative("nciks").is_contained_in("afs", ["1-LAF", "2-ACC"]).has_max("nciks", lambda v: v <= 5)
    whole = verify(df, check)
    chunks = [data[i::parts] for i in range(parts)]
    states = None
    for chunk in chunks:
        s = metric_state(spark.createDataFrame(chunk, "nciks int, afs string"), [check])
        states = s if states is None else states.unionByName(s)
    merged = combine_states(states, [check], df.schema).first().asDict()
    assert evaluate([check], df.schema, merged).rows == whole.rows


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-2, 3))), min_size=1, max_size=25), st.integers(1, 5))
def test_result_independent_of_partitioning(spark, data, n):
    df = spark.createDataFrame(data, "x int")
    check = Check("Error", "c").is_complete("x").is_non_negative("x").has_min("x", lambda v: v >= -2)
    assert verify(df.repartition(n), check).rows == verify(df.coalesce(1), check).rows


def test_row_level_split(spark):
    sub = tables(spark)["sub"]
    flagged = {r["adsh"]: r["failed"] for r in split_rows(sub, suites.submissions_suite()).collect()}
    assert flagged == {
        "A1": [],
        "A2": [],
        "A3": ["complete_zipba"],
        "A4": ["contained_in_afs", "non_negative_nciks"],
    }


def test_by_group_counts(spark):
    sub = tables(spark)["sub"]
    got = suites.by_filing_quarter(sub, suites.submissions_suite())
    rows = {(r["filed_quarter"], r["constraint"]): (r["n_rows"], r["n_passing"], r["constraint_status"]) for r in got.collect()}
    assert rows[("2020-Q1", "CompletenessConstraint(Completeness(zipba,None))")] == (4, 3, "Failure")
    assert len(rows) == 8


def test_by_quarter_invalid_dates_form_their_own_group(spark):
    sub = tables(spark)["sub"]
    odd = sub.limit(1).withColumn("filed", sub["filed"] * 0 - 5)
    got = suites.by_filing_quarter(sub.unionByName(odd), suites.submissions_suite())
    assert got.where("filed_quarter IS NULL").count() == 8


def test_status_summary_and_diff(spark):
    t = tables(spark)
    reports = None
    for dataset, (table, suite) in suites.FOUR_DATASET_SUITES.items():
        r = verify(t[table], suite()).report(spark).selectExpr(f"'{dataset}' AS dataset", "*")
        reports = r if reports is None else reports.unionByName(r)
    summary = {r["dataset"]: (r["n_constraints"], r["n_failed"], r["check_status"]) for r in suites.verification_status_summary(reports).collect()}
    assert summary == {"submission": (8, 3, "Error"), "tag": (3, 3, "Error"), "presentation": (3, 2, "Error"), "numeric": (5, 3, "Error")}
    a = verify(t["num"].where("ddate < 20200101"), suites.numbers_suite()).report(spark)
    b = verify(t["num"], suites.numbers_suite()).report(spark)
    diff = {r["constraint"]: (r["status_a"], r["status_b"], r["changed"]) for r in suites.status_diff(a, b).collect()}
    assert len(diff) == 5
    assert diff["CompletenessConstraint(Completeness(ddate,None))"] == ("Success", "Failure", True)
    assert [k for k, v in diff.items() if v[2]] == ["CompletenessConstraint(Completeness(ddate,None))"]


@pytest.mark.parametrize("bad", [[], ["1-LAF"]])
def test_contained_in_empty_or_single_list(spark, bad):
    df = spark.createDataFrame([("1-LAF",), (None,)], "afs string")
    row = verify(df, Check("Error", "c").is_contained_in("afs", bad)).rows[0]
    assert row[4] == ("Success" if bad else "Failure")


def test_suite_is_one_scan_without_python(spark, sf001):
    from fixtures import plan_text

    from veritab.operators.verify import metric_state

    num = spark.read.parquet(f"{sf001}/num.parquet")
    tree = plan_text(metric_state(num, [suites.number_keys_suite(), suites.numbers_suite()])).split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
    assert "Exchange" in tree and tree.count("HashAggregate") == 2
    assert "Python" not in tree


def test_rename_ignores_absent_names(spark):
    report = verify(tables(spark)["num"], suites.number_keys_suite()).report(spark)
    renamed = suites.rename_columns(report, {**suites.PUBLISHED_REPORT_NAMES, "not_there": "x"})
    assert renamed.columns == ["check", "check_level", "status", "constraint", "result", "message"]
    assert [tuple(r) for r in renamed.collect()] == [tuple(r) for r in report.collect()]


def test_filing_timeliness_by_hand(spark):
    import datetime as dt

    from veritab.plans.quality import filing_timeliness

    # Made-up filings: a repeated row, an invalid period, and a late acceptance.
    rows = [
        ("F1", "10-K", 20191231, 20200301, dt.datetime(2020, 3, 1, 12, 0)),
        ("F1", "10-K", 20191231, 20200301, dt.datetime(2020, 3, 1, 12, 0)),
        ("F2", "10-K", 20190631, 20190801, dt.datetime(2019, 8, 9, 0, 0)),
        ("F3", "10-Q", 20200331, 20200410, dt.datetime(2020, 4, 11, 23, 59)),
    ]
    df = spark.createDataFrame(rows, "adsh string, form string, period int, filed int, accepted timestamp")
    got = {r["form"]: tuple(r)[1:] for r in filing_timeliness(df).collect()}
    assert got == {"10-K": (2, 1, 61.0, 61, 1), "10-Q": (1, 1, 10.0, 10, 0)}
