"""Entry point for ``python -m rowsieve`` and ``spark-submit``."""

from rowsieve.cli import main

if __name__ == "__main__":
    main()
