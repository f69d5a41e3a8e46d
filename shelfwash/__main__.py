"""Entry point for `python -m shelfwash` and spark-submit."""

from shelfwash.cli import main

main()
