"""``python -m rivulet``: see :mod:`rivulet.cli`."""

import sys

from rivulet.cli import main

sys.exit(main())
