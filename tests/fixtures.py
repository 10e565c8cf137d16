"""Small hand-written filing tables covering the edge cases of curation and checks.

All names, codes and amounts are made up for the tests.
"""

import datetime as dt

from veritab.plans.tables import NUM_SCHEMA, PRE_SCHEMA, SIC_SCHEMA, SUB_SCHEMA, TAG_SCHEMA


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


# Filings: A2 has an industry code absent from the lookup, A3 has none,
# A4 breaks several constraints (negative nciks, unknown filer status).
SUB_ROWS = [
    ("A1", 1, "ALDER CORP", 1000, None, None, None, "02110", 1, ts("2020-01-15 16:05:00"), 1, 20200115, "1-LAF", "10-K", None, None, None, None, None),
    ("A2", 2, "BIRCH INC", 9999, None, None, None, "K1A 0B1", 2, ts("2020-02-03 09:30:00"), 0, 20200203, "4-NON", "10-K", None, None, None, None, None),
    ("A3", 3, "CEDAR LLC", None, None, None, None, None, 1, ts("2020-02-20 11:00:00"), 1, 20200220, None, "10-Q", None, None, None, None, None),
    ("A4", 4, "DOGWOOD CO", 2000, None, None, None, "94105", -1, ts("2020-03-02 17:45:00"), 1, 20200302, "9-BAD", "10-Q", None, None, None, None, None),
]

# Numbers: a repeated row (A1), a NULL amount (A2), a case variant (A4) and an orphan (A9).
NUM_ROWS = [
    ("A1", "Assets", "v2019", None, 20191231, 0, "USD", 1000.5, None),
    ("A1", "Assets", "v2019", None, 20191231, 0, "USD", 1000.5, None),
    ("A1", "GrossProfit", "v2019", None, 20191231, 4, "USD", -20.0, None),
    ("A2", "Liabilities", "v2019", None, 20191231, 0, "USD", None, None),
    ("A3", "EarningsPerShareBasic", "v2019", None, 20191231, 1, "USD", 0.25, None),
    ("A4", "Revenues", "v2019", None, 20191231, 4, "USD", 77.0, None),
    ("A4", "assets", "v2019", None, None, None, "USD", 5.0, None),
    ("A9", "Assets", "v2019", None, 20191231, 2, None, 9.0, None),
]

TAG_ROWS = [
    ("Assets", "v2019", 0, 0, "monetary", None, None, None, None),
    ("SharesIssued", "v2019", 0, 0, "shares", None, None, None, None),
    ("EarningsPerShareBasic", "v2019", 0, 0, "perShare", None, None, None, None),
    ("AssetsAbstract", "v2019", 0, 1, None, None, None, None, None),
]

PRE_ROWS = [
    ("A1", 1, 1, None, 0, "H", None, None, None, 0),
    ("A1", 3, 2, None, 0, "H", None, None, None, 0),
    ("A1", 9, 3, None, 0, "X", None, None, None, 0),
    ("A1", None, 4, None, 0, "H", None, None, None, 0),
]

SIC_ROWS = [
    (1000, "METAL MINING", None),
    (2000, "FOOD PRODUCTS", None),
    (3000, "RUBBER PRODUCTS", None),
]

EXPECTED_FACTS = [
    (1000, "METAL MINING", "ALDER CORP", "A1", "Assets", "v2019", 20191231, 0, "USD", 1000.5),
    (1000, "METAL MINING", "ALDER CORP", "A1", "Assets", "v2019", 20191231, 0, "USD", 1000.5),
    (1000, "METAL MINING", "ALDER CORP", "A1", "GrossProfit", "v2019", 20191231, 4, "USD", -20.0),
    (None, None, "BIRCH INC", "A2", "Liabilities", "v2019", 20191231, 0, "USD", None),
    (None, None, "CEDAR LLC", "A3", "EarningsPerShareBasic", "v2019", 20191231, 1, "USD", 0.25),
]


def tables(spark):
    return {
        "sub": spark.createDataFrame(SUB_ROWS, SUB_SCHEMA),
        "num": spark.createDataFrame(NUM_ROWS, NUM_SCHEMA),
        "tag": spark.createDataFrame(TAG_ROWS, TAG_SCHEMA),
        "pre": spark.createDataFrame(PRE_ROWS, PRE_SCHEMA),
        "sic": spark.createDataFrame(SIC_ROWS, SIC_SCHEMA),
    }


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def plan_text(df, mode="formatted"):
    """The physical plan as ``DataFrame.explain`` prints it."""
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()
