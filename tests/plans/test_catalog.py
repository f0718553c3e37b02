"""Test that every job is listed in the catalog and documented."""

import re
from pathlib import Path

from casetide.plans.catalog import all_jobs

JOB_LIST = Path(__file__).parents[2] / "docs" / "jobs.md"


def test_every_job_has_a_docstring_and_is_documented_once():
    jobs = all_jobs()
    assert all(job.__doc__ for job in jobs.values())
    documented = re.findall(
        r"^### (\w+)$", JOB_LIST.read_text(encoding="utf-8"), re.MULTILINE
    )
    assert sorted(documented) == sorted(jobs)
