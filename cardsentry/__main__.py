"""Entry point for ``python -m cardsentry`` and for ``spark-submit``."""

import sys

from cardsentry.cli import main

sys.exit(main())
