"""CLI entry point for `python -m litlode` and spark-submit."""

from litlode.cli import main

if __name__ == "__main__":
    main()
