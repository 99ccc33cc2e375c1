"""Run a corpus query from the command line: ``python -m tillwise.llm --help``."""

import sys

from tillwise.catalog import discover_jobs
from tillwise.cli import main
from tillwise.llm import queries

if __name__ == "__main__":
    sys.exit(main(offered=discover_jobs(queries)))
