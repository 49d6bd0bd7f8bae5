"""Run with ``python -m tallyboard``, or pass this file to ``spark-submit``."""

from tallyboard.cli import main

raise SystemExit(main())
