import sys

from loadledger.cli import main

sys.exit(main())
