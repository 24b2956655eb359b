"""Entry point for ``python -m martforge`` and ``spark-submit``."""

from martforge.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
