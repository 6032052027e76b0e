"""Entry point for ``python -m cartlift`` and ``spark-submit``."""

from cartlift.cli import main

if __name__ == "__main__":
    main()
