"""CLI entry point for ``python -m spokecast.llm``, which runs a single corpus report."""

import sys

from spokecast.catalog import discover_jobs
from spokecast.cli import main
from spokecast.llm import queries

if __name__ == "__main__":
    sys.exit(main(available=discover_jobs(queries)))
