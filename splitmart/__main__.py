"""Entry point for ``python -m splitmart`` and ``spark-submit``."""

import sys

from splitmart.cli import main

sys.exit(main())
