"""CLI entry point for ``python -m lakedock`` and ``spark-submit``."""

import sys

from lakedock.cli import main

if __name__ == "__main__":
    sys.exit(main())
