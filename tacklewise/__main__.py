"""The entry point for ``python -m tacklewise`` and for ``spark-submit``."""

import sys

from tacklewise.cli import main

if __name__ == "__main__":
    sys.exit(main())
