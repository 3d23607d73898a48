"""Entry point for ``python -m termweave`` and spark-submit."""

import sys

from termweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
