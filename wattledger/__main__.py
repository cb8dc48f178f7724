"""CLI entry point for ``python -m wattledger`` and ``spark-submit``."""

import sys

from wattledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
