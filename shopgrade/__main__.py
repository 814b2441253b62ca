"""CLI entry point for `python -m shopgrade` and `spark-submit`."""

from shopgrade.cli import main

if __name__ == "__main__":
    main()
