"""CLI entry point for `python -m yardflow` and spark-submit."""

from yardflow.cli import main

if __name__ == "__main__":
    main()
