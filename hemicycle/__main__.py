import sys

from hemicycle.cli import main

sys.exit(main())
