import os
import statistics

import duckdb
import pytest
from fixtures import rows
from test_oracle import same

from veritab.plans import anomalies
from veritab.plans.tables import NUM_SCHEMA


@pytest.mark.parametrize(
    "query, sql",
    [
        (anomalies.fact_value_outliers_report, anomalies.FACT_VALUE_OUTLIERS_SQL),
        (anomalies.metric_history_report, anomalies.METRIC_HISTORY_SQL),
        (anomalies.printed_statements_report, anomalies.PRINTED_STATEMENTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    tables = os.path.join(data_root, folder)
    duck = duckdb.connect()
    for name in ("sub", "num", "pre", "metrics"):
        duck.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    same(query(spark, tables), duck, sql)


def test_medians_of_even_and_odd_groups(spark):
    groups = {"a": [3.0, 1.0, 2.0], "b": [5.0, 1.0, 1.0, 9.5], "c": [7.0], "d": [-2.0, -2.0]}
    df = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    expected = sorted((k, len(values), statistics.median(values)) for k, values in groups.items())
    assert rows(anomalies.grouped_medians(df, ["k"], "v")) == expected


def test_amount_in_the_wrong_scale_is_found(spark):
    # Made-up amounts: one is given in thousands.
    amounts = [100.0, 110.0, -120.0, 90.0, 105.0, 95.0, 115000.0, 0.0, None, float("nan")]
    num = spark.createDataFrame([("A1", "Assets", "v", None, 20191231, 0, "USD", v, None) for v in amounts], NUM_SCHEMA)
    assert [(r["value"], r["n_values"]) for r in anomalies.fact_value_outliers(num).collect()] == [(115000.0, 7)]


def test_repeated_outliers_stay_and_amounts_without_concept_or_unit_go(spark):
    # Made-up amounts: the last of each group is given in thousands, and is reported twice.
    amounts = [100.0, 110.0, -120.0, 90.0, 105.0, 95.0, 115000.0, 115000.0]
    groups = [("Assets", "USD"), (None, "USD"), ("Assets", None)]
    num = spark.createDataFrame([("A1", tag, "v", None, 20191231, 0, uom, v, None) for tag, uom in groups for v in amounts], NUM_SCHEMA)
    found = anomalies.fact_value_outliers(num).collect()
    assert [(r["tag"], r["uom"], r["value"], r["n_values"]) for r in found] == [("Assets", "USD", 115000.0, 8)] * 2


def test_drop_below_earlier_runs_is_flagged(spark):
    # Made-up runs: the last but one drops, and one run is stored twice.
    passing = [99, 98, 99, 98, 99, 98, 50, 99]
    stored = [(1, "tag", f"2024010{i}_000000", "c", 100, n) for i, n in enumerate(passing)]
    metrics = spark.createDataFrame(stored + stored[:1], "feed_id long, dataset string, run_id string, constraint string, n_rows long, n_passing long")
    flagged = anomalies.metric_history_anomalies(metrics).where("is_anomaly").collect()
    assert [(r["run_id"], r["n_earlier"]) for r in flagged] == [("20240106_000000", 6)]


def test_drift_between_quarters(spark):
    counts = [("form", "2020Q1", "10-K", 3), ("form", "2020Q1", None, 1), ("form", "2020Q3", "10-K", 1), ("form", "2020Q3", "8-K", 3)]
    df = spark.createDataFrame(counts, "column_name string, filed_quarter string, value string, n long")
    assert rows(anomalies.category_drift(df)) == [("form", "2020Q1", 4, None, None), ("form", "2020Q3", 4, 0.75, "8-K")]
