"""CLI entry point for ``python -m candlemill``."""

from candlemill.cli import main

main()
