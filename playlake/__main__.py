"""CLI entry point for `python -m playlake` and spark-submit."""

from playlake.cli import main

if __name__ == "__main__":
    main()
