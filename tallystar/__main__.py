"""Entry point for ``python -m tallystar`` and ``spark-submit tallystar/__main__.py``."""

import sys

from tallystar.plans.cli import main

sys.exit(main())
