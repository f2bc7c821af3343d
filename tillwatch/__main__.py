"""CLI entry point for ``python -m tillwatch`` and ``spark-submit``."""

from tillwatch.cli import main

if __name__ == "__main__":
    main()
