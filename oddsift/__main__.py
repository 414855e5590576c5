import sys

from oddsift.cli import main

sys.exit(main())
