"""Run the command-line interface: ``python -m cohortlab``."""

import sys

from cohortlab.cli import main

sys.exit(main())
