"""Entry point for running corpus reports with ``python -m spendlake.llm``."""

from spendlake.llm.cli import main

if __name__ == "__main__":
    main()
