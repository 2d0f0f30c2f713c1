"""Entry point for ``python -m aislewright.llm`` and spark-submit."""

from aislewright.llm.cli import main

main()
