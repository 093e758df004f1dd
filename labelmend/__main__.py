"""CLI entry point for ``python -m labelmend`` and ``spark-submit``."""

from labelmend.cli import main

if __name__ == "__main__":
    main()
