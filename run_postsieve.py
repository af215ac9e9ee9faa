"""CLI entry point for spark-submit."""

from postsieve.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
