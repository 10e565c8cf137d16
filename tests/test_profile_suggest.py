import math

import pytest
from fixtures import tables

from veritab import verify
from veritab.functions.bounds import share_lower_bound_value
from veritab.operators.profile import column_summary, distinct_counts, histogram_candidates_of, histograms, value_counts
from veritab.plans import profiles
from veritab.plans.quality import check_from_suggestions, suggest_then_verify


def summary_of(df):
    return {r["column_name"]: r for r in column_summary(df, quantiles=True).collect()}


@pytest.mark.parametrize(
    "values, expected",
    [
        (["1", "2", None], "Integral"),
        (["1", "2", None, "2.5"], "Fractional"),
        (["1", "2", None, "2.5", "x"], "String"),
        (["true", "false", None], "Boolean"),
        ([" 1", "2"], "String"),
        (["+7", "-0", ".5"], "Fractional"),
        (["1\n"], "String"),
        ([None, None], "Unknown"),
        (["", "1"], "String"),
    ],
)
def test_detected_type(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert summary_of(df)["v"]["detected_type"] == expected


def test_value_classes_partition_values(spark):
    df = spark.createDataFrame([(v,) for v in ["1", "1.5", "true", "x", "", None]], "v string")
    r = summary_of(df)["v"]
    assert (r["n_integral"], r["n_fractional"], r["n_boolean"], r["n_string"]) == (1, 1, 1, 2)


def test_numeric_statistics(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 1e16), (None, -2.0)], "i int, d double")
    s = summary_of(df)
    assert (s["i"]["min_value"], s["i"]["max_value"], s["i"]["sum_value"], s["i"]["mean_value"]) == (1.0, 3.0, 6.0, 2.0)
    assert math.isclose(s["i"]["stddev_value"], math.sqrt(2 / 3))
    assert s["d"]["max_value"] == 1e16 and s["d"]["n_present"] == 3
    assert s["i"]["detected_type"] == "Integral" and s["d"]["detected_type"] == "Fractional"
    assert s["i"]["q50"] == 2.0


def test_text_statistics_only_for_numeric_text(spark):
    df = spark.createDataFrame([("1", "a"), ("3", "2")], "n string, s string")
    s = summary_of(df)
    assert s["n"]["sum_value"] == 4.0 and s["s"]["sum_value"] is None


def test_exact_distinct_and_unique(spark):
    df = spark.createDataFrame(
        [("a", 0.0), ("a", -0.0), ("b", None), ("B", 1.5), (None, 1.5)], "s string, d double"
    )
    got = {r["column_name"]: (r["n_distinct"], r["n_unique"]) for r in distinct_counts(value_counts(df)).collect()}
    assert got == {"s": (3, 2), "d": (2, 0)}


def test_histogram_ratios_and_null_row(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "s string")
    h = {r["value"]: (r["n_value"], r["ratio"]) for r in histograms(df, ["s"]).collect()}
    assert h == {"x": (2, 0.5), "y": (1, 0.25), None: (1, 0.25)}


def test_histogram_limit_is_exact(spark):
    df = spark.createDataFrame([(str(i),) for i in range(121)] + [(str(i),) for i in range(120)], "s string")
    assert histograms(df, ["s"]).count() == 0
    assert histograms(df.where("s <> '120'"), ["s"]).count() == 120


def test_completeness_bound_example(spark):
    df = spark.createDataFrame([(1 if i < 90 else None,) for i in range(100)], "v int")
    got = profiles.rule_for_table("completeness_bound", df).collect()
    assert len(got) == 1 and got[0]["bound"] == 0.84
    assert "16.0% missing" in got[0]["description"]
    assert share_lower_bound_value(0.9, 100) == 0.84


def test_category_ranges(spark):
    df = spark.createDataFrame([("a",)] * 60 + [("b",)] * 35 + [("c",)] * 5, "cat string")
    full = profiles.rule_for_table("value_range", df).collect()
    assert [r["allowed_values"] for r in full] == [["a", "b", "c"]]
    frac = profiles.rule_for_table("fractional_range", df).collect()
    assert [(r["allowed_values"], r["bound"]) for r in frac] == [(["a", "b"], 0.9)]
    assert frac[0]["coverage"] == 0.95


def test_identifier_column_gets_no_range(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in range(100)], "s string")
    assert profiles.rule_for_table("value_range", df).count() == 0


def test_nulls_count_as_covered_and_first_value_always_taken(spark):
    df = spark.createDataFrame([(None,)] * 95 + [("a",)] * 3 + [("b",)] * 2, "s string")
    frac = profiles.rule_for_table("fractional_range", df).collect()
    assert [(r["allowed_values"], r["coverage"]) for r in frac] == [(["a"], 0.98)]


def test_ties_ordered_by_value(spark):
    df = spark.createDataFrame([("b",)] * 5 + [("a",)] * 5 + [("c",)] * 5, "s string")
    assert profiles.rule_for_table("value_range", df).first()["allowed_values"] == ["a", "b", "c"]


def test_suggestions_on_fixture_and_code_escapes(spark):
    # Made-up awkward column name and value for the test.
    df = spark.createDataFrame([("O'Neil \"x\"",)] * 10 + [("plain",)] * 10, "`a.b c` string")
    got = {r["rule"]: r["code"] for r in profiles.suggestions(df).collect()}
    assert got["complete"] == '.is_complete("a.b c")'
    assert got["value_range"] == r""".is_contained_in("a.b c", ["O'Neil \"x\"","plain"])"""
    compiled = eval("__import__('veritab').Check('Error', 'x')" + got["value_range"])
    assert compiled.constraints[0].metric.allowed == ("O'Neil \"x\"", "plain")


def test_empty_table_gets_no_suggestions(spark):
    empty = tables(spark)["sub"].limit(0)
    assert profiles.suggestions(empty).count() == 0


def test_every_suggestion_passes_on_its_own_data(spark):
    t = tables(spark)
    for name in ("sub", "num", "tag", "pre"):
        results = suggest_then_verify(t[name])
        assert results and all(status == "Success" for _, _, status in results), (name, results)


def test_suggestion_check_runs_in_one_verification(spark):
    sub = tables(spark)["sub"]
    rows = profiles.suggestions(sub).collect()
    result = verify(sub, check_from_suggestions(rows))
    assert len(result.rows) == len(rows)


def test_profile_passes_do_not_grow_with_columns(spark, workdir):
    from fixtures import plan_text

    spark.range(10).selectExpr(*[f"id + {i} AS c{i}" for i in range(40)]).write.parquet(f"{workdir}/wide")
    wide = spark.read.parquet(f"{workdir}/wide")
    tree = plan_text(column_summary(wide)).split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
    assert tree.replace("BroadcastExchange", "").count("Exchange") == 1
    assert "Expand" not in tree


def test_suggestions_read_a_table_once_for_all_but_the_histograms(spark, workdir):
    from fixtures import plan_text

    tables(spark)["sub"].write.parquet(f"{workdir}/sub")
    summary, hist = profiles.suggestion_inputs(spark.read.parquet(f"{workdir}/sub"))
    assert plan_text(summary).count("Scan parquet") == 0
    assert plan_text(hist).split("\n\n")[0].count("Scan parquet") == 1


def test_summary_keeps_every_column_that_can_have_a_histogram(spark):
    few = [f"cast(id % {n} as string) as c{n}" for n in (1, 119, 120)]
    df = spark.range(5000).selectExpr(*few, "cast(null as string) as none", "cast(id as string) as many", "id")
    for table, expected in ((df, ["c1", "c119", "c120", "none"]), (df.limit(0), ["c1", "c119", "c120", "none", "many"])):
        summary = column_summary(table).collect()
        unread = table.where("raise_error('read again') is null")
        assert histogram_candidates_of(unread, ("string",), summary=summary) == expected


def test_column_quartiles_within_rank_error(spark, sf001):
    import pyarrow.parquet as pq

    got = {(r["table_name"], r["column_name"]): r for r in profiles.quantiles_report(spark, sf001).collect()}
    for table in ("num", "pre"):
        data = pq.read_table(f"{sf001}/{table}.parquet")
        for name in data.column_names:
            key = (table, name)
            if key not in got:
                continue
            values = sorted(float(v) for v in data.column(name).to_pylist() if v is not None)
            n = len(values)
            for q, field in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
                estimate = got[key][field]
                if n == 0:
                    assert estimate is None
                    continue
                target = math.ceil(q * n)
                lo = next(i for i, v in enumerate(values) if v == estimate) + 1
                hi = n - next(i for i, v in enumerate(reversed(values)) if v == estimate)
                assert lo - 0.01 * n <= target <= hi + 0.01 * n, (key, field)


def test_profile_runs_accumulate(spark, sf0001, workdir):
    from veritab.plans import quality

    first = quality.profile_tables(spark, sf0001, workdir, run_id="20240101_000000").collect()
    second = quality.profile_tables(spark, sf0001, workdir, run_id="20240101_000001").collect()
    assert len(first) == len(second) == 47
    stored = spark.read.parquet(f"{workdir}/*/profile/*").groupBy("run_id").count().collect()
    assert {r["run_id"]: r["count"] for r in stored} == {"20240101_000000": 47, "20240101_000001": 47}


def test_full_profile_reads_the_table_once(spark, sf001):
    from fixtures import plan_text

    df = profiles.column_profile(spark.read.parquet(f"{sf001}/num.parquet"))
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1
    assert final.count("ReusedExchange") >= 2
