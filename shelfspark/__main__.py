"""CLI entry point for ``python -m shelfspark`` and ``spark-submit``."""

import sys

from shelfspark.cli import main

if __name__ == "__main__":
    sys.exit(main())
