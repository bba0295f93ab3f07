"""``python -m ratingtide``: run a named job from the command line."""

import sys

from ratingtide.plans.cli import main

sys.exit(main())
