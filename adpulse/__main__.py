"""Run ``python -m adpulse``; see :mod:`adpulse.cli`."""

import sys

from adpulse.cli import main

sys.exit(main())
