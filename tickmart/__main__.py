"""Entry point for ``python -m tickmart``."""

import sys

from tickmart.cli import main

sys.exit(main())
