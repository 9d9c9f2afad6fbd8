"""Entry point for ``python -m tradeassay`` and ``spark-submit``."""

from tradeassay.cli import main

if __name__ == "__main__":
    main()
