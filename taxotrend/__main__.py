"""CLI entry point for ``python -m taxotrend`` and ``spark-submit``."""

import sys

from taxotrend.cli import main

if __name__ == "__main__":
    sys.exit(main())
