"""Run a corpus job: ``python -m sheetmill.llm JOB --data-dir IN --output-dir OUT``."""

import sys

from sheetmill.cli import main
from sheetmill.jobs import discover_jobs
from sheetmill.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
