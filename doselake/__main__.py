"""Command-line entry point for ``python -m doselake``."""

from doselake.cli import main

main()
