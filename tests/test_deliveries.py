"""Profiles over deliveries: exact figures of all rows so far, whatever was taken in together or twice."""

import random

from pyspark.sql import functions as F

from veritab.plans.deliveries import profiles_by_delivery, stored_states, take_in


def test_profiles_describe_all_rows_so_far(spark, workdir):
    dice = random.Random(3)
    labels = ["2020-Q1", "2020-Q2", "2020-Q4", None]
    table = [(label, dice.choice([None, *range(-50, 4000)]), dice.choice([None, "a", "b"]), None) for label in labels for _ in range(3000)]
    df = spark.createDataFrame(table, "quarter string, amount long, `unit.of` string, never double")
    df.write.partitionBy("quarter").parquet(f"{workdir}/rows")
    df = spark.read.parquet(f"{workdir}/rows")
    for delivered in (df.where("quarter < '2020-Q2'"), df.where("quarter is not null"), df, df):
        take_in(delivered, "amounts", "quarter", f"{workdir}/states")
    take_in(df.limit(0), "empty", "quarter", f"{workdir}/states")
    got = {(r["delivery"], r["column_name"]): r for r in profiles_by_delivery(spark, f"{workdir}/states").collect()}
    assert len(got) == 12 and stored_states(spark, f"{workdir}/states").count() == 12
    for i, label in enumerate(labels):
        so_far = table[: 3000 * (i + 1)]
        for place, name in ((1, "amount"), (2, "unit.of"), (3, "never")):
            values = sorted(r[place] for r in so_far if r[place] is not None)
            row = got[label, name]
            assert (row["n_rows"], row["n_present"]) == (len(so_far), len(values))
            assert abs(row["approx_distinct"] - len(set(values))) <= 0.05 * len(set(values))
            if name != "amount":
                assert (row["min_value"], row["max_value"], row["mean_value"], row["approx_median"]) == (None,) * 4
                continue
            assert (row["min_value"], row["max_value"]) == (values[0], values[-1])
            assert abs(row["mean_value"] - sum(values) / len(values)) < 1e-6
            ranks = [n + 1 for n, v in enumerate(values) if v == row["approx_median"]]
            assert min(abs(n - len(values) / 2) for n in ranks) <= max(1, 0.01 * len(values))


def test_only_new_deliveries_are_read(spark, workdir):
    spark.range(20).select("id", (F.col("id") % 2).alias("part")).write.partitionBy("part").parquet(f"{workdir}/rows")
    df = spark.read.parquet(f"{workdir}/rows")
    take_in(df.where("part = 0"), "t", "part", f"{workdir}/states")
    unreadable = F.when(F.col("part") == 0, F.raise_error(F.lit("read again")).cast("long")).otherwise(F.col("id"))
    take_in(df.withColumn("id", unreadable), "t", "part", f"{workdir}/states")
    assert {r["delivery"]: r["n_rows"] for r in profiles_by_delivery(spark, f"{workdir}/states").collect()} == {"0": 10, "1": 20}
