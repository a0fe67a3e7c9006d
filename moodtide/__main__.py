"""CLI entry point. Run with ``python -m moodtide`` or pass this file to ``spark-submit``."""

import sys

from moodtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
