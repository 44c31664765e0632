"""Entry point for ``python -m adtally`` and ``spark-submit``."""

import sys

from adtally.cli import main

sys.exit(main())
