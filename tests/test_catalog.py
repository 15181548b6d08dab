"""The job catalog: every job callable, every reference SQL tied to a job."""

import inspect

from gavel.plans.catalog import JOBS, REFERENCE_SQL


def test_every_job_takes_a_session_and_a_folder():
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "source_dir"], name
        assert name == name.lower() and " " not in name


def test_reference_sql_belongs_to_jobs():
    assert set(REFERENCE_SQL) <= set(JOBS)
    assert all(sql.strip().upper().startswith(("SELECT", "WITH")) for sql in REFERENCE_SQL.values())
