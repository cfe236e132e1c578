"""Entry point for ``python -m weatherframe``."""

from weatherframe.cli import main

if __name__ == "__main__":
    main()
