import sys

from forumlens.cli import main

sys.exit(main())
