"""CLI entry point for ``python -m lienbook`` and ``spark-submit``."""

from lienbook.cli import main

main()
