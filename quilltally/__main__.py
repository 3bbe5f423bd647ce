"""CLI entry point for ``python -m quilltally`` and ``spark-submit``."""

from quilltally.cli import main

if __name__ == "__main__":
    main()
