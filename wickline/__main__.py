"""Entry point for ``python -m wickline``."""

from wickline.cli import main

main()
