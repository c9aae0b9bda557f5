"""Entry point for ``python -m rigbooks``."""

from rigbooks.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
