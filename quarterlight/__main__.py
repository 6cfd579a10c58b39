"""Entry point for ``python -m quarterlight`` and ``spark-submit``."""

from quarterlight.cli import main

if __name__ == "__main__":
    main()
