"""Entry point for ``python -m aislewright`` and spark-submit."""

from aislewright.cli import main

main()
