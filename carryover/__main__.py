"""CLI entry point. Run with ``python -m carryover`` or pass this file to spark-submit."""

import sys

from carryover.cli import main

sys.exit(main())
