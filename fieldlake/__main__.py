import sys

from fieldlake.cli import main

sys.exit(main())
