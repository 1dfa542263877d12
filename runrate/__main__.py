"""Command line entry point: ``python -m runrate --help``."""

from runrate.cli import main

if __name__ == "__main__":
    main()
