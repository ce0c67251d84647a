"""Command-line entry point for corpus jobs."""

import sys

from ledgerlens.cli import main
from ledgerlens.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
