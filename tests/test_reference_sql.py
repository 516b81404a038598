"""Every job with a reference statement returns exactly the reference rows."""

import pytest

from occurlab.plans.reference_sql import ORACLE_SQL
from tests.compare import assert_same_rows
from tests.registry import JOBS

# The dirtiest stages and the build itself are also checked on the small copy with nulls,
# repeated rows and repeated keys.
ODD_CHECKS = ("current_occurrences", "located_events", "impute_build_year", "build_master",
              "describe_numeric", "duplicate_lines", "validate_occurrences",
              "narratives_csv_round_trip")


def test_every_reference_statement_has_a_job():
    assert set(ORACLE_SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference(spark, duck, sf_dir, name):
    assert_same_rows(JOBS[name](spark, sf_dir), duck, ORACLE_SQL[name])


@pytest.mark.parametrize("name", ODD_CHECKS)
def test_job_matches_reference_on_odd_rows(spark, duck_odd, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), duck_odd, ORACLE_SQL[name])
