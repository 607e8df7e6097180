"""Run the command line: ``python -m geomarts refresh ...``."""

from geomarts.cli import main

main()
