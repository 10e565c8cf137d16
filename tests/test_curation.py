from fixtures import EXPECTED_FACTS, plan_text, rows, tables

from veritab.plans import facts


def test_curated_facts_keep_duplicates_and_missing_industries(spark):
    t = tables(spark)
    got = facts.curate_facts(t["sub"], t["num"], t["sic"])
    assert list(got.columns) == list(facts.CURATED_COLUMNS)
    assert rows(got) == sorted(EXPECTED_FACTS, key=repr)


def test_filings_with_industry_keeps_every_filing(spark):
    t = tables(spark)
    got = {r["adsh"]: (r["sic_code"], r["industry_title"]) for r in facts.filings_with_industry(t["sub"], t["sic"]).collect()}
    assert got == {"A1": (1000, "METAL MINING"), "A2": (None, None), "A3": (None, None), "A4": (2000, "FOOD PRODUCTS")}


def test_filing_facts_left_keeps_filings_without_numbers(spark):
    t = tables(spark)
    sub = t["sub"].unionByName(
        spark.createDataFrame([("A5", 5, "ELM LTD")], "adsh string, cik bigint, name string"), allowMissingColumns=True
    )
    got = facts.filing_facts_left(sub, t["num"]).collect()
    assert len(got) == 8
    lonely = [r for r in got if r["adsh"] == "A5"]
    assert len(lonely) == 1 and lonely[0]["tag"] is None and lonely[0]["value"] is None
    assert not [r for r in got if r["adsh"] == "A9"]


def test_reconciliation_accounts_for_every_number(spark):
    t = tables(spark)
    num = t["num"].unionByName(
        spark.createDataFrame([("A1", None)], "adsh string, tag string"), allowMissingColumns=True
    )
    got = dict(facts.curated_facts_reconciliation(t["sub"], num).collect())
    assert got == {"tag_null": 1, "orphan": 1, "kept": 5, "case_variant": 1, "other_tag": 1}
    assert sum(got.values()) == num.count()


def test_reconciliation_counts_fan_out_once(spark):
    t = tables(spark)
    sub = t["sub"].unionByName(t["sub"].where("adsh = 'A1'"))
    got = dict(facts.curated_facts_reconciliation(sub, t["num"]).collect())
    assert got["kept"] == 5


def test_industry_summary_equals_grouped_curated_rows(spark):
    t = tables(spark)
    sub = t["sub"].unionByName(t["sub"].where("adsh = 'A1'"))
    curated = facts.curate_facts(sub, t["num"], t["sic"])
    expected = {}
    for r in curated.collect():
        key = (r["sic_code"], r["tag"])
        e = expected.setdefault(key, [0, set(), 0, None, None, 0.0])
        e[0] += 1
        e[1].add(r["adsh"])
        if r["value"] is not None:
            e[2] += 1
            e[3] = r["value"] if e[3] is None else min(e[3], r["value"])
            e[4] = r["value"] if e[4] is None else max(e[4], r["value"])
            e[5] += r["value"]
    got = facts.industry_fact_summary(sub, t["num"], t["sic"]).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r["sic_code"], r["tag"])]
        assert (r["n_rows"], r["n_filings"], r["n_values"], r["min_value"], r["max_value"]) == (
            e[0], len(e[1]), e[2], e[3], e[4],
        )
        assert (r["sum_value"] or 0.0) == e[5]


def test_orphans_and_unknown_industries(spark):
    t = tables(spark)
    assert rows(facts.orphan_numbers(t["sub"], t["num"])) == [("A9", 1)]
    assert rows(facts.unknown_industry_filings(t["sub"], t["sic"])) == [(9999, 1, 1)]


def test_lookup_is_broadcast_and_tag_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(facts.curated_facts_from_tables(spark, sf001))
    assert "BroadcastHashJoin LeftOuter BuildRight" in plan
    assert "In(tag, [Assets,EarningsPerShareBasic,GrossProfit,Liabilities])" in plan.split("PushedFilters")[-1].split("\n")[0] or any(
        "In(tag, [Assets,EarningsPerShareBasic,GrossProfit,Liabilities])" in line for line in plan.splitlines() if "PushedFilters" in line
    )
    assert "ReadSchema: struct<adsh:string,tag:string,version:string,ddate:int,qtrs:int,uom:string,value:double>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_adaptive_execution_splits_a_hot_filing(spark, sf001):
    """One filing holds a tenth of all numbers; its partition is joined in several tasks."""
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    }
    session = spark.newSession()
    for key, value in low.items():
        session.conf.set(key, value)
    num = session.read.parquet(f"{sf001}/num.parquet").repartition(8)
    joined = facts.filing_facts_left(session.read.parquet(f"{sf001}/sub.parquet"), num)
    joined.collect()
    assert "skew=true" in plan_text(joined, "simple")


def test_office_coverage(spark):
    t = tables(spark)
    sic = spark.createDataFrame([(1000, "METAL MINING", "Office A"), (2000, "FOOD PRODUCTS", "Office B")], t["sic"].schema)
    sub = t["sub"].unionByName(t["sub"].where("adsh = 'A1'"))  # a repeated filing counts once
    assert rows(facts.office_coverage(spark, sub, t["num"], sic)) == [("Office A", 1, 1), ("Office B", 1, 0), ("unassigned", 2, 0)]
