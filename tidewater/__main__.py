"""``python -m tidewater``: the command line of :mod:`tidewater.cli`."""

from tidewater.cli import main

main()
