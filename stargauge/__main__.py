import sys

from stargauge.cli import main

sys.exit(main())
