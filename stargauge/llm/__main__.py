import sys

from stargauge.llm.cli import main

sys.exit(main())
