import sys

from tallylake.cli import main

sys.exit(main())
