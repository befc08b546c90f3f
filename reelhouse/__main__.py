"""Entry point for ``python -m reelhouse``."""

from reelhouse.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
