"""CLI entry point for ``python -m ledgerflow`` and ``spark-submit``."""

import sys

from ledgerflow.cli import main

sys.exit(main())
