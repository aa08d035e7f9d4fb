"""CLI entry point for ``python -m loggrove``."""

from loggrove.cli import main

main()
