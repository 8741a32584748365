import sys

from tallyfolio.cli import main

sys.exit(main())
