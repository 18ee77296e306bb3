"""CLI entry point for `python -m moundwatch` and `spark-submit moundwatch/__main__.py`."""

import sys

from moundwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
