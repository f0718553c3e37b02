"""Entry point for ``python -m casetide`` and for ``spark-submit``."""

import sys

from casetide.cli import main

if __name__ == "__main__":
    sys.exit(main())
