"""Run a corpus job on a data directory: ``python -m tallyline.llm JOB --data DIR --output DIR``."""

from tallyline.cli import run_job_command
from tallyline.llm.jobs import JOBS

if __name__ == "__main__":
    run_job_command("tallyline.llm", JOBS)
