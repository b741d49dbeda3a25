"""Entry point for ``python -m stayledger`` and ``spark-submit``."""

import sys

from stayledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
