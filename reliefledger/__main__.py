import sys

from reliefledger.cli import main

sys.exit(main())
