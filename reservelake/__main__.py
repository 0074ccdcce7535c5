"""CLI entry point for ``python -m reservelake``."""

from reservelake.cli import main

if __name__ == "__main__":
    main()
