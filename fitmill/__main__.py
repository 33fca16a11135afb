"""Entry point for ``python -m fitmill`` and ``spark-submit``."""

from fitmill.cli import main

if __name__ == "__main__":
    main()
