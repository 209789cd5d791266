import sys

from hearthmark.cli import main

sys.exit(main())
