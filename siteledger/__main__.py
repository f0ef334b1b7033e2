"""CLI entry point. Run ``python -m siteledger --help`` to list the commands."""

from siteledger.cli import main

main()
