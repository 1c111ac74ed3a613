"""CLI entry point for `python -m shiftproof` and spark-submit."""

import sys

from shiftproof.cli import main

if __name__ == "__main__":
    sys.exit(main())
