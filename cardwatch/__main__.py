"""Entry point for ``python -m cardwatch`` and for spark-submit."""

from cardwatch.cli import main

if __name__ == "__main__":
    main()
