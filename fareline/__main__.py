"""Run the CLI with ``python -m fareline`` or ``spark-submit fareline/__main__.py``."""

import sys

from fareline.cli import main

if __name__ == "__main__":
    sys.exit(main())
