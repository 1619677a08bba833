import sys

from hoplake.cli import main

sys.exit(main())
