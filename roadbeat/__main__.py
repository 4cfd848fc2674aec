"""Run a job from the command line: ``python -m roadbeat --help``."""

import sys

from roadbeat.cli import main

sys.exit(main())
