"""Entry point for ``python -m mailgauge`` and ``spark-submit``."""

from mailgauge.cli import main

if __name__ == "__main__":
    main()
