"""CLI entry point for ``python -m spendlake``."""

from spendlake.cli import main

raise SystemExit(main())
