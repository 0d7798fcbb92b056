"""Test that job results exactly match those of their reference SQL statements."""

import pytest

from fondsmith.jobs import all_jobs
from fondsmith.plans.reporting.report import catalogue_report
from fondsmith.statements import STATEMENT_FILES
from tests.support.tables import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if name in STATEMENT_FILES
}


def test_report_matches_sql_on_sample_data(spark, sample):
    assert_matches_sql(
        catalogue_report(spark, sample.folder), sample, "catalogue_report"
    )
