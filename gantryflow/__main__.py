"""Entry point for ``python -m gantryflow`` and spark-submit."""

import sys

from gantryflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
