"""Entry point for `python -m mailsift` and for `spark-submit`."""

from mailsift.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
