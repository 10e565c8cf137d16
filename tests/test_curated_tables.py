"""Facts kept current over deliveries, gated curation, and standard concepts for filers' own ones."""

import random

import pytest
from fixtures import rows, tables
from pyspark.sql import functions as F

from veritab.plans import concepts, gated, periods, references
from veritab.plans.tables import NUM_SCHEMA, SUB_SCHEMA, TAG_SCHEMA


def filings(spark, *own):
    """Filings given as accession number, registrant and filing date; other fields are empty."""
    names = SUB_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(dict(adsh=a, cik=c, filed=f).get(n) for n in names) for a, c, f in own], SUB_SCHEMA)


def test_gated_curation_splits_all_distinct_numbers(spark, workdir):
    t = tables(spark)
    unnamed = t["sub"].where("adsh = 'A3'").withColumn("name", F.lit(None).cast("string"))
    sub = t["sub"].where("adsh <> 'A3'").union(unnamed)
    once = None
    for n, (subs, nums) in enumerate([(sub, t["num"]), (sub.union(sub), t["num"].union(t["num"]))]):  # the second is delivered twice
        got = rows(gated.gated_curation(subs, nums, t["sic"], workdir, "gated_facts", f"{workdir}/facts", f"run{n}"))
        assert once in (None, got)
        once = got
    assert [(r[2], r[4], r[9]) for r in once] == [("ALDER CORP", "Assets", 1000.5), ("ALDER CORP", "GrossProfit", -20.0), ("BIRCH INC", "Liabilities", None)]
    held = {(r["adsh"], r["tag"]): r["failed"] for r in gated.quarantined(spark, workdir, "run1").collect()}
    assert set(held) == {("A3", "EarningsPerShareBasic"), ("A4", "assets"), ("A9", "Assets")}
    assert held["A3", "EarningsPerShareBasic"] == [gated.NO_FILER]
    assert len(held["A4", "assets"]) == 2 and gated.NO_FILING in held["A9", "Assets"] and len(held["A9", "Assets"]) == 2
    assert [tuple(r)[:3] for r in gated.finished_runs(spark, workdir).orderBy("run_id").collect()] == [("run0", 4, 3), ("run1", 4, 3)]


def test_failed_run_changes_nothing(spark, workdir):
    t = tables(spark)
    gated.gated_curation(t["sub"], t["num"], t["sic"], workdir, "steady_facts", f"{workdir}/facts", "first")
    before = rows(spark.table("steady_facts"))
    broken = t["sic"].withColumn("industry_title", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        gated.gated_curation(t["sub"], t["num"].limit(1), broken, workdir, "steady_facts", f"{workdir}/facts", "second")
    assert rows(spark.table("steady_facts")) == before
    assert [r["run_id"] for r in gated.finished_runs(spark, workdir).collect()] == ["first"]


def test_similar_sets_equal_all_pairs(spark):
    dice = random.Random(2)
    words = "abcdefghijkl"
    sets = [sorted({dice.choice(words[: dice.randint(2, 12)]) for _ in range(dice.randint(1, 7))}) for _ in range(160)]
    left, right = ({tuple(s) for s in part} for part in (sets[:100], sets[60:]))

    def similarity(a, b):
        return len(set(a) & set(b)) / len(set(a) | set(b))

    frames = [spark.createDataFrame([(list(s),) for s in side], "words array<string>") for side in (left, right)]
    for least in (0.5, 0.8):
        expected = {(a, b): similarity(a, b) for a in left for b in right if similarity(a, b) >= least}
        got = {(tuple(r["left"]), tuple(r["right"])): r["similarity"] for r in concepts.similar_sets(*frames, least).collect()}
        assert got == expected


def test_custom_concepts_find_the_closest_standard_name(spark):
    def concept(name, version, custom):
        return (name, version, custom, 0, None, None, None, None, None)

    names = [("AssetsNet", "v1", 0), ("NetAssets", "v2", 0), ("OtherCash", "v1", 0), ("assetsNetTotal", "F1", 1), ("NetAssets", "F1", 1), ("Zzz", "F1", 1), ("", "F1", 1)]
    tag = spark.createDataFrame([concept(*n) for n in names + names[:4]], TAG_SCHEMA)
    num = [("F1", name, version, None, 1, 0, "USD", 1.0, None) for name, version in [("assetsNetTotal", "F1")] * 3 + [("NetAssets", "v2")]]
    got = rows(concepts.custom_concept_matches(tag, spark.createDataFrame(num, NUM_SCHEMA)))
    assert got == [("NetAssets", "AssetsNet", 1.0, 0), ("assetsNetTotal", "AssetsNet", 2 / 3, 3)]


def test_later_filings_never_change_what_was_known(spark):
    sub = filings(spark, ("F1", 1, 20200301), ("F2", 1, 20210301), ("F3", 1, 20220301))
    amounts = [("F1", 20191231, 1.0), ("F2", 20201231, 2.0), ("F2", 20191231, 1.5), ("F3", 20200630, 9.0), ("F3", 20211231, 3.0), ("F3", 20201231, None)]
    num = spark.createDataFrame([(a, "Assets", "v", None, d, 0, "USD", v, None) for a, d, v in amounts], NUM_SCHEMA)
    got = {(r["adsh"], r["ddate"]): (r["prior_ddate"], r["prior_value"], r["prior_adsh"]) for r in periods.facts_with_prior_period(num, sub).collect()}
    none = (None, None, None)
    assert got == {
        ("F1", 20191231): none,
        ("F2", 20191231): none,
        ("F2", 20201231): (20191231, 1.5, "F2"),
        ("F3", 20200630): (20191231, 1.5, "F2"),
        ("F3", 20211231): (20201231, 2.0, "F2"),
    }


def test_references_name_the_rows_that_break_them(spark):
    orders = spark.createDataFrame([(n % 30, "x") for n in range(99)] + [(77, None)], "buyer int, note string")
    people = spark.createDataFrame([(n, None) for n in range(40)] * 2, "id long, nick string")
    got = rows(references.suggested_references({"orders": orders, "people": people}))
    assert got == [("orders", "buyer", "people", "id", 100, 1, 31, True)]


def test_rows_that_swap_a_missing_value_are_different(spark):
    left = spark.createDataFrame([(1,), (1,)], "a int")
    right = spark.createDataFrame([(1, "x", None), (1, None, "x")], "b int, c string, d string")
    assert rows(references.suggested_references({"left": left, "right": right}))[0] == ("left", "a", "right", "b", 2, 0, 1, False)
