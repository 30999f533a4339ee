"""CLI entry point for ``python -m spokecast`` and ``spark-submit``."""

import sys

from spokecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
