"""CLI entry point for the corpus jobs: ``python -m stayrank.llm JOB --data DIR [--output DIR]``."""

import sys

from stayrank.cli import main
from stayrank.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
