"""Entry point for ``python -m lapledger`` and ``spark-submit``."""

from lapledger.cli import main

main()
