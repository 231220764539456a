"""Entry point for ``python -m sponsorscope`` and ``spark-submit``."""

import sys

from sponsorscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
