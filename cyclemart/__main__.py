"""Entry point for ``python -m cyclemart`` and spark-submit."""

import sys

from cyclemart.cli import main

sys.exit(main())
