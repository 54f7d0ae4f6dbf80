"""CLI entry point for ``python -m sheetfold`` and ``spark-submit``."""

import sys

from sheetfold.cli import main

sys.exit(main())
