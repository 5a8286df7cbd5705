"""Entry point for `python -m lexmill` and for spark-submit."""

from lexmill.cli import main

main()
