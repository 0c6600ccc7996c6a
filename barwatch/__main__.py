"""CLI entry point for ``python -m barwatch`` and ``spark-submit barwatch/__main__.py``."""

from barwatch.cli import main

if __name__ == "__main__":
    main()
