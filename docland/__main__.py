"""``python -m docland``: see :mod:`docland.cli`."""

import sys

from docland.cli import main

sys.exit(main())
