import sys

from trendlift.cli import main

sys.exit(main())
