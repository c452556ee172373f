"""CLI entry point. Run `python -m silverscreen`, or pass this file to spark-submit."""

from silverscreen.cli import main

if __name__ == "__main__":
    main()
