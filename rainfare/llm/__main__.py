"""Entry point for running the corpus jobs with ``python -m rainfare.llm``."""

import sys

from rainfare.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
