"""Entry point for ``python -m rankfactor`` and ``spark-submit``."""

from rankfactor.cli import main

if __name__ == "__main__":
    main()
