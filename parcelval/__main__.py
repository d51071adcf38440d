"""Entry point for ``python -m parcelval`` and ``spark-submit``."""

import sys

from parcelval.cli import main

if __name__ == "__main__":
    sys.exit(main())
