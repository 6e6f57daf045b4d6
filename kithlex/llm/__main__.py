"""Command-line entry point."""

from kithlex.llm.cli import main

if __name__ == "__main__":
    main()
