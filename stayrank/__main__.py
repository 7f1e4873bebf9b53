"""Entry point for ``python -m stayrank`` and for ``spark-submit``."""

import sys

from stayrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
