"""Every catalogued report against its SQL statement, run by DuckDB on the same files."""

import pytest

from ledgerlens.plans.catalog import ANALYTICS, REPORTS
from ledgerlens.sources.bank import read_bank

from ledgerlens.functions.dates import resolve_as_of

from conftest import duck_for, rows_of_duck, rows_of_spark

ALL = {**REPORTS, **ANALYTICS}
WITH_SQL = sorted(name for name, r in ALL.items() if r.sql)


@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_sql_sf001(spark, sf001, name):
    report = ALL[name]
    bank = read_bank(spark, sf001)
    as_of = resolve_as_of(spark, None, bank) if report.dated else None
    got = rows_of_spark(report.run(bank, as_of))
    want = rows_of_duck(duck_for(sf001), report.sql)
    assert got == want


@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    report = ALL[name]
    bank = read_bank(spark, odd_dir)
    as_of = resolve_as_of(spark, None, bank) if report.dated else None
    got = rows_of_spark(report.run(bank, as_of))
    want = rows_of_duck(duck_for(odd_dir), report.sql)
    assert got == want
