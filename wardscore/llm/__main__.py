"""CLI for the corpus operators. Each function in ``queries`` is a subcommand."""

from wardscore.cli import main
from wardscore.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
