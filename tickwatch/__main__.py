"""CLI entry point for `python -m tickwatch` and `spark-submit`."""

from tickwatch.cli import main

if __name__ == "__main__":
    main()
