import sys

from wardbook.cli import main

sys.exit(main())
