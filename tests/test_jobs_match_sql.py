"""Tests that every job with a SQL equivalent matches DuckDB's output on realistic, edge-case and empty tables."""

from pathlib import Path

import pytest

from tests.comparing import assert_job_matches_sql
from wardscore.cli import discover_jobs
from wardscore.plans import sql
from wardscore.stats.regression import NoCompleteRowsError

JOBS_WITH_SQL = sorted(
    discover_jobs().keys()
    & {path.stem for path in Path(sql.__file__).parent.glob("*.sql")}
)
JOBS_REQUIRING_MODEL = {"export_hospital_performance", "label_with_saved_model"}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    data_dirs = (
        [sample_dir, awkward_dir]
        if name in JOBS_REQUIRING_MODEL
        else [sample_dir, awkward_dir, empty_dir]
    )
    assert_job_matches_sql(spark, discover_jobs()[name], sql.load_sql(name), data_dirs)


@pytest.mark.parametrize("name", sorted(JOBS_REQUIRING_MODEL))
def test_model_job_raises_on_empty_input(spark, empty_dir, name):
    with pytest.raises(NoCompleteRowsError, match="No row has all of"):
        discover_jobs()[name](spark, empty_dir)
