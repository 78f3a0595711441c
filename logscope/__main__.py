"""CLI entry point for python -m logscope and spark-submit."""

import sys

from logscope.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
