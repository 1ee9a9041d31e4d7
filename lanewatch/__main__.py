"""Entry point for ``python -m lanewatch`` and spark-submit."""

import sys

from lanewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
