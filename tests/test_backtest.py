"""Backtested suggestions equal suggesting from the earlier rows and testing the next ones, year by year."""

import os

import pytest
from pyspark.sql import functions as F
from veritab.functions.values import value_class
from veritab.operators.profile import CLASSES, STATS
from veritab.operators.suggest import all_suggestions
from veritab.plans.backtest import backtest, suggestion_backtest_report
from veritab.plans.profiles import suggestion_inputs


def year_by_year(df, year):
    """Suggest and test with one scan for each year and suggestion."""
    years = sorted(r[0] for r in df.select(year).distinct().collect())
    found = set()
    for now in years[1:]:
        earlier, rows = df.where(F.col(year) < now).drop(year), df.where(F.col(year) == now)
        learned = all_suggestions(*suggestion_inputs(earlier, measures=(CLASSES, STATS)))
        for s in learned.collect():
            value = F.col(s["column_name"])
            if s["rule"] in ("complete", "completeness_bound"):
                passes = value.isNotNull()
            elif s["rule"] == "type":
                wanted = ["Integral", "Fractional"] if s["suggested_type"] == "Fractional" else [s["suggested_type"]]
                passes = value.isNull() | value_class(value).isin(wanted)
            elif s["rule"] == "non_negative":
                passes = value.isNull() | F.coalesce(value.try_cast("double") >= 0, F.lit(False))
            else:
                passes = value.isNull() | value.isin(s["allowed_values"])
            n, good = rows.agg(F.count("*"), F.count_if(passes)).first()
            found.add((now, s["column_name"], s["rule"], s["bound"], n, good, good / n >= (1 if s["bound"] is None else s["bound"])))
    return found


def test_equals_suggesting_year_by_year(spark):
    table = []
    for n in range(1200):
        year = 2001 + n // 300
        kind = f"k{n % 5}" if year < 2003 else f"k{n % 9}"
        code = str(n % 50) if year < 2004 else "x"
        table.append((year, n if year < 2003 else -n, kind, code, str(n % (70 * (year - 2000))), None if n % 11 == 0 else f"v{n % 3}", None))
    df = spark.createDataFrame(table, "y int, amount long, kind string, code string, grows string, gaps string, never string")
    df = df.withColumn("grows", F.concat(F.lit("g"), "grows"))
    got = [tuple(r) for r in backtest(df, "y").collect()]
    assert len(got) == len(set(got)) and set(got) == year_by_year(df, "y")


@pytest.mark.parametrize("table", [[], [(2001, 1)]])
def test_one_year_has_nothing_to_test(spark, table):
    assert backtest(spark.createDataFrame(table, "y int, a int"), "y").collect() == []
