"""The entry point for ``python -m ordertide`` and for ``spark-submit``."""

import sys

from ordertide.cli import main

sys.exit(main())
