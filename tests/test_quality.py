"""Integrity checks, the quarantine load and the typed load."""

import datetime as dt
import os
import tempfile

import pytest
from ledgerlens.operators.integrity_sql import INTEGRITY_CHECKS_SQL
from ledgerlens.sources.bank import read_bank, read_table


def test_csv_tables_read_by_checked_header(spark, sf001):
    raw = tempfile.mkdtemp(prefix="raw-csv-")
    branches = read_bank(spark, sf001).branches
    (branches.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(os.path.join(raw, "branches")))
    got = read_table(spark, raw, "branches", fmt="csv")
    assert got.exceptAll(branches).count() == 0 and branches.exceptAll(got).count() == 0
    shuffled = tempfile.mkdtemp(prefix="raw-csv-")
    (branches.select(*reversed(branches.columns)).write.option("header", "true")
     .csv(os.path.join(shuffled, "branches")))
    with pytest.raises(Exception):
        read_table(spark, shuffled, "branches", fmt="csv").collect()
