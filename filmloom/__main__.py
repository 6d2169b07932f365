"""CLI entry point for ``python -m filmloom`` and ``spark-submit``."""

import sys

from filmloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
