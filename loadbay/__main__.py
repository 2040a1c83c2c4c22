"""CLI entry point for ``python -m loadbay`` and ``spark-submit loadbay/__main__.py``."""

from loadbay.cli import main

if __name__ == "__main__":
    main()
