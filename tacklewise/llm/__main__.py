"""Run a corpus job on Spark: ``python -m tacklewise.llm JOB``."""

import sys

from tacklewise.cli import main
from tacklewise.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
