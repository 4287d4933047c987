"""Entry point for ``python -m splitline`` and ``spark-submit``."""

from splitline.cli import main

if __name__ == "__main__":
    main()
