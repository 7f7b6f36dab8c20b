import sys

from keepline.cli import main

sys.exit(main())
