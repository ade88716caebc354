"""Entry point for ``python -m basketweave`` and ``spark-submit``."""

import sys

from basketweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
