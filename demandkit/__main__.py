"""Entry point for ``python -m demandkit`` and for ``spark-submit``."""

from demandkit.cli import main

if __name__ == "__main__":
    main()
