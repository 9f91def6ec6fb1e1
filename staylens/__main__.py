"""CLI entry point for ``python -m staylens`` and ``spark-submit``."""

from staylens.cli import main

main()
