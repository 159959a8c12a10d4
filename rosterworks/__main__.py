"""Entry point for ``python -m rosterworks`` and ``spark-submit``."""

import sys

from rosterworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
