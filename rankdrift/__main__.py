"""CLI entry point for ``python -m rankdrift`` and ``spark-submit``."""

from rankdrift.cli import main

if __name__ == "__main__":
    main()
