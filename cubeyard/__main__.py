"""CLI entry point for ``python -m cubeyard``."""

from cubeyard.cli import main

main()
