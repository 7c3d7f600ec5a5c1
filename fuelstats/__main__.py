"""CLI entry point for ``python -m fuelstats`` and ``spark-submit fuelstats/__main__.py``."""

from fuelstats.cli import main

if __name__ == "__main__":
    main()
