"""Command-line entry point for the corpus operators: ``python -m marquee.llm --help``."""

import sys

from marquee.cli import main
from marquee.llm import queries

sys.exit(main(modules=[queries], program="marquee.llm"))
