"""CLI for running warehouse loads, streaming jobs and named queries."""

from starloom.cli.parser import main

__all__ = ["main"]
