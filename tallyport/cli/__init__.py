"""Command-line interface with one subcommand per job, for scheduled or manual runs.

The exit status is 0 on success, so a scheduler can retry or alert on any non-zero status.
"""

import inspect
import logging
from collections.abc import Sequence

from tallyport.cli.arguments import build_parser
from tallyport.named_queries import discover_queries
from tallyport.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the requested subcommand."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyport").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    args.handler(build_session(f"tallyport {args.command}", args.master), args)
