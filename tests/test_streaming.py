"""Streaming and incremental jobs end with the same result as the batch jobs."""

import datetime as dt
import glob
import os
import shutil

import pytest
from fixtures import rows, tables

from veritab import verify
from veritab.plans import jobs
from veritab.plans.suites import number_keys_suite
from veritab.sources.delimited import write_tsv


def deliveries(spark, num, workdir, parts=4):
    staged = f"{workdir}/staged"
    write_tsv(num.repartition(parts), staged)
    return sorted(glob.glob(f"{staged}/part-*.csv"))


def arrive(files, incoming):
    os.makedirs(incoming, exist_ok=True)
    for f in files:
        shutil.move(f, os.path.join(incoming, os.path.basename(f)))


def test_incremental_report_counts_each_delivery_once(spark, workdir):
    t = tables(spark)
    files = deliveries(spark, t["num"], workdir, parts=3)
    report = None
    for i, f in enumerate(files + files[-1:]):
        report = jobs.verify_delivery(
            spark, f, os.path.basename(f)[:10] + str(i if i < len(files) else len(files) - 1),
            number_keys_suite(), f"{workdir}/state", f"{workdir}/out", run_id=f"run{i}",
        )
    expected = verify(t["num"], number_keys_suite()).rows
    assert sorted(tuple(r) for r in report.collect()) == sorted(tuple(r) for r in expected)
