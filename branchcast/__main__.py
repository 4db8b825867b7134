"""Entry point for ``python -m branchcast`` and ``spark-submit``."""

import sys

from branchcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
