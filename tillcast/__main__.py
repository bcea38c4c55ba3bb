"""CLI entry point for ``python -m tillcast`` and ``spark-submit tillcast/__main__.py``."""

from tillcast.cli import main

if __name__ == "__main__":
    main()
