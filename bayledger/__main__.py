import sys

from bayledger.cli import main

sys.exit(main())
