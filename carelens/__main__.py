"""CLI entry point for ``python -m carelens`` and ``spark-submit``."""

from carelens.cli import main

if __name__ == "__main__":
    main()
