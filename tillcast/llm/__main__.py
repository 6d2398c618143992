"""CLI entry point for ``python -m tillcast.llm``."""

import sys

from tillcast.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
