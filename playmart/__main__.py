"""CLI entry point, run with `python -m playmart` or passed to `spark-submit` as the application file."""

import sys

from playmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
