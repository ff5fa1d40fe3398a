"""CLI entry point for ``python -m homeroom`` and ``spark-submit``."""

from homeroom.cli import main

if __name__ == "__main__":
    main()
