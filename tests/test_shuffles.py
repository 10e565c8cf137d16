"""Reports over large tables move each row as few times as they can."""

import re

from fixtures import tables

from veritab.plans import anomalies, facts, quality, references
from veritab.plans.tables import NUM_SCHEMA


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df):
    return len(re.findall(r"\bExchange (?:hash|range|roundrobin)", plan(df)))


def test_known_filings_are_left_out_before_numbers_are_counted(spark):
    t = tables(spark)
    found = plan(facts.orphan_numbers(t["sub"], t["num"]))
    assert found.index("HashAggregate") < found.index("LeftAnti")


def test_repeated_rows_are_counted_after_they_are_dealt_out(spark):
    copies = quality.row_copies(spark.createDataFrame([("F1", None)] * 3 + [(None, "F1")], "a string, b string"))
    found = plan(copies)  # from the last step down to the first
    assert found.rindex("HashAggregate") < found.index("Exchange")
    assert sorted(r["copies"] for r in copies.collect()) == [1, 3]


def test_values_of_a_column_are_moved_without_names_or_rows(spark):
    found = references.column_values(spark.createDataFrame([], NUM_SCHEMA), {"adsh": 0, "ddate": 1})
    assert [f.dataType.simpleString() for f in found.schema] == ["int", "bigint", "bigint", "bigint"]


def test_amounts_are_moved_without_what_is_computed_from_them(spark):
    steps = plan(anomalies.fact_value_outliers(tables(spark)["num"])).splitlines()
    moved = [below for step, below in zip(steps, steps[1:]) if "Exchange hash" in step and "Project" in below]
    assert any("adsh" in columns for columns in moved)
    assert not [columns for columns in moved if "AS cell" in columns or ("adsh" in columns and "AS size" in columns)]
