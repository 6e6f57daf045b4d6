"""Command-line entry point."""

from kithlex.cli import main

if __name__ == "__main__":
    main()
