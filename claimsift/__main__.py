"""CLI entry point for ``python -m claimsift`` and ``spark-submit``."""

from claimsift.cli import main

if __name__ == "__main__":
    main()
