import re
from pathlib import Path

from shiftproof.jobs import discover_jobs

JOBS_PAGE = Path(__file__).parents[1] / "docs" / "jobs.md"


def test_every_job_is_documented_once():
    documented_jobs = re.findall(
        r"(?m)^\| `(\w+)` \|", JOBS_PAGE.read_text(encoding="utf-8")
    )
    assert sorted(documented_jobs) == sorted(discover_jobs())
