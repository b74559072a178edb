"""CLI entry point for ``python -m tickwarden`` and ``spark-submit``."""

import sys

from tickwarden.cli import main

sys.exit(main())
