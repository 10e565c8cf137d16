"""Compare reports with reference SQL run by DuckDB over the same stored tables."""

import math
import os

import duckdb
import pytest

from veritab.plans import concepts, facts, gated, periods, profiles, quality, references, suites

TABLES = ("sub", "num", "tag", "pre", "sic")


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


def normalise(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(None if math.isnan(v) else round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}"))
        elif isinstance(v, list):
            out.append(tuple(v))
        else:
            out.append(v)
    return tuple(out)


def equal(x, y):
    """Equal values; sums of doubles depend on the order of rows in their last digits."""
    return math.isclose(x, y, rel_tol=1e-12) if isinstance(x, float) and isinstance(y, float) else x == y


def same(spark_df, duck, sql):
    a = sorted((normalise(r) for r in spark_df.collect()), key=repr)
    b = sorted((normalise(r) for r in duck.execute(sql).fetchall()), key=repr)
    assert len(a) == len(b)
    assert [(x, y) for x, y in zip(a, b, strict=True) if not all(map(equal, x, y))] == []


@pytest.mark.parametrize(
    "query, sql",
    [
        (facts.curated_facts_from_tables, facts.CURATED_FACTS_SQL),
        (facts.filings_with_industry_report, facts.FILINGS_WITH_INDUSTRY_SQL),
        (facts.filing_facts_left_report, facts.FILING_FACTS_LEFT_SQL),
        (facts.reconciliation_report, facts.RECONCILIATION_SQL),
        (facts.industry_summary_report, facts.INDUSTRY_FACT_SUMMARY_SQL),
        (facts.orphan_numbers_report, facts.ORPHAN_NUMBERS_SQL),
        (facts.unknown_industry_report, facts.UNKNOWN_INDUSTRY_SQL),
        (facts.orphan_presentation_report, facts.ORPHAN_PRESENTATION_SQL),
        (facts.resent_filings_report, facts.RESENT_FILINGS_SQL),
        (profiles.completeness_report, profiles.COLUMN_COMPLETENESS_SQL),
        (profiles.min_max_report, profiles.COLUMN_MIN_MAX_SQL),
        (profiles.numeric_stats_report, profiles.COLUMN_NUMERIC_STATS_SQL),
        (profiles.inferred_types_report, profiles.COLUMN_INFERRED_TYPES_SQL),
        (profiles.distinct_exact_report, profiles.COLUMN_DISTINCT_EXACT_SQL),
        (profiles.histograms_report, profiles.COLUMN_HISTOGRAMS_SQL),
        (quality.duplicate_rows_report, quality.DUPLICATE_ROWS_SQL),
        (quality.duplicate_fact_keys_report, quality.DUPLICATE_FACT_KEYS_SQL),
        (quality.tag_case_conflicts_report, quality.TAG_CASE_CONFLICTS_SQL),
        (quality.undefined_tags_report, quality.UNDEFINED_TAGS_SQL),
        (quality.completeness_by_quarter_report, quality.COMPLETENESS_BY_QUARTER_SQL),
        (suites.numbers_failures_report, suites.NUMBERS_FAILURES_BY_FILING_SQL),
        (quality.quarantined_submissions, quality.QUARANTINED_SUBMISSIONS_SQL),
        (quality.quarantined_numbers, quality.QUARANTINED_NUMBERS_SQL),
        (suites.submissions_by_quarter_report, suites.SUBMISSIONS_BY_QUARTER_SQL),
        (suites.submissions_report, suites.SUBMISSIONS_REPORT_SQL),
        (suites.tags_report, suites.TAGS_REPORT_SQL),
        (suites.presentation_report, suites.PRESENTATION_REPORT_SQL),
        (suites.numbers_report, suites.NUMBERS_REPORT_SQL),
        (suites.submission_keys_report, suites.SUBMISSION_KEYS_REPORT_SQL),
        (suites.number_keys_report, suites.NUMBER_KEYS_REPORT_SQL),
        (suites.four_dataset_reports, suites.FOUR_DATASET_REPORTS_SQL),
        (suites.status_summary_report, suites.STATUS_SUMMARY_SQL),
        (suites.run_diff_report, suites.RUN_DIFF_SQL),
        (facts.key_fact_rows_report, facts.KEY_FACT_ROWS_SQL),
        (facts.office_coverage_report, facts.OFFICE_COVERAGE_SQL),
        (profiles.table_sizes_report, profiles.TABLE_SIZES_SQL),
        (quality.filing_timeliness_report, quality.FILING_TIMELINESS_SQL),
        (quality.restated_facts_report, quality.RESTATED_FACTS_SQL),
        (concepts.custom_concept_matches_report, concepts.CUSTOM_CONCEPT_MATCHES_SQL),
        (gated.gated_curation_report, gated.GATED_CURATION_SQL),
        (periods.facts_with_prior_period_report, periods.PRIOR_PERIOD_SQL),
        (periods.key_figures_panel_report, periods.KEY_FIGURES_SQL),
        (references.suggested_references_report, references.SUGGESTED_REFERENCES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_reference_sql(spark, sf001, duck, query, sql):
    same(query(spark, sf001), duck, sql)


def test_approximate_reports_within_tolerance(spark, sf001, duck):
    exact = dict(((r[0], r[1]), r[2]) for r in duck.execute(profiles.COLUMN_DISTINCT_EXACT_SQL).fetchall())
    for r in profiles.distinct_approx_report(spark, sf001).collect():
        true = exact[(r["table_name"], r["column_name"])]
        assert abs(r["approx_distinct"] - true) <= 0.05 * true
    usage = dict(duck.execute("SELECT tag, count(DISTINCT adsh) FROM num WHERE tag IS NOT NULL GROUP BY tag").fetchall())
    got = quality.tag_usage_report(spark, sf001).collect()
    assert len(got) == len(usage)
    for r in got:
        assert r["approx_filings"] >= 1 and abs(r["approx_filings"] - usage[r["tag"]]) <= 0.05 * usage[r["tag"]]


def test_quantiles_within_rank_error(spark, sf001, duck):
    for r in quality.key_tag_quantiles_report(spark, sf001).collect():
        values = sorted(v for (v,) in duck.execute("SELECT value FROM num WHERE tag = ? AND value IS NOT NULL", [r["tag"]]).fetchall())
        n = len(values)
        assert r["n_values"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
