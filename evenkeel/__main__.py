"""Entry point for `python -m evenkeel`."""

from evenkeel.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
