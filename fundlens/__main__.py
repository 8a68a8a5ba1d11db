"""CLI entry point for ``python -m fundlens`` and spark-submit."""

import sys

from fundlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
