"""Entry point for ``python -m paperkite`` and ``spark-submit``."""

import sys

from paperkite.cli import main

if __name__ == "__main__":
    sys.exit(main())
