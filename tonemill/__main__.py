"""CLI entry point. Run ``python -m tonemill --help`` to list the available jobs."""

from tonemill.cli import main

main()
