"""Table-level reports agree with reference SQL on the odd copy of the tables (NULLs, repeats, repeated keys)."""

import os

import duckdb
import pytest
from test_oracle import TABLES, same

from veritab.plans import concepts, facts, gated, periods, profiles, quality, references, suites

REPORTS = [
    (facts.curated_facts_from_tables, facts.CURATED_FACTS_SQL),
    (facts.filings_with_industry_report, facts.FILINGS_WITH_INDUSTRY_SQL),
    (facts.filing_facts_left_report, facts.FILING_FACTS_LEFT_SQL),
    (facts.reconciliation_report, facts.RECONCILIATION_SQL),
    (facts.industry_summary_report, facts.INDUSTRY_FACT_SUMMARY_SQL),
    (facts.orphan_numbers_report, facts.ORPHAN_NUMBERS_SQL),
    (facts.unknown_industry_report, facts.UNKNOWN_INDUSTRY_SQL),
    (profiles.numeric_stats_report, profiles.COLUMN_NUMERIC_STATS_SQL),
    (profiles.histograms_report, profiles.COLUMN_HISTOGRAMS_SQL),
    (quality.duplicate_rows_report, quality.DUPLICATE_ROWS_SQL),
    (quality.duplicate_fact_keys_report, quality.DUPLICATE_FACT_KEYS_SQL),
    (quality.tag_case_conflicts_report, quality.TAG_CASE_CONFLICTS_SQL),
    (quality.undefined_tags_report, quality.UNDEFINED_TAGS_SQL),
    (quality.completeness_by_quarter_report, quality.COMPLETENESS_BY_QUARTER_SQL),
    (suites.status_summary_report, suites.STATUS_SUMMARY_SQL),
    (suites.submissions_by_quarter_report, suites.SUBMISSIONS_BY_QUARTER_SQL),
    (suites.numbers_failures_report, suites.NUMBERS_FAILURES_BY_FILING_SQL),
    (suites.run_diff_report, suites.RUN_DIFF_SQL),
    (concepts.custom_concept_matches_report, concepts.CUSTOM_CONCEPT_MATCHES_SQL),
    (gated.gated_curation_report, gated.GATED_CURATION_SQL),
    (periods.facts_with_prior_period_report, periods.PRIOR_PERIOD_SQL),
    (periods.key_figures_panel_report, periods.KEY_FIGURES_SQL),
    (references.suggested_references_report, references.SUGGESTED_REFERENCES_SQL),
]


@pytest.mark.parametrize("report, sql", REPORTS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_report_on_odd_tables(spark, data_root, report, sql):
    odd = os.path.join(data_root, "odd")
    duck = duckdb.connect()
    for name in TABLES:
        duck.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd}/{name}.parquet')")
    same(report(spark, odd), duck, sql)


def test_reconciliation_sums_to_row_count_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    got = dict(facts.reconciliation_report(spark, odd).collect())
    assert sum(got.values()) == spark.read.parquet(f"{odd}/num.parquet").count()


def test_suggestions_hold_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    statuses = {r["constraint_status"] for r in quality.suggest_then_verify_report(spark, odd).collect()}
    assert statuses == {"Success"}
