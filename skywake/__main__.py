"""CLI entry point for ``python -m skywake`` and spark-submit."""

from skywake.cli import main

main()
