"""The corpus operators as commands: ``python -m brookmill.llm --help``."""

from __future__ import annotations

from collections.abc import Sequence

from brookmill.cli import build_command_parser, get_public_functions, run_command
from brookmill.llm import queries
from brookmill.llm.jaccard import similar_groups
from brookmill.llm.neighbours import nearest_neighbours
from brookmill.llm.projections import near_duplicate_vectors
from brookmill.llm.secret_scan import list_candidates

# These operators need no trained model, so all their parameters can be exposed as CLI options.
OPERATORS = {
    "similar-groups": similar_groups,
    "near-duplicate-vectors": near_duplicate_vectors,
    "nearest-neighbours": nearest_neighbours,
    "secret-candidates": list_candidates,
}
QUERIES = get_public_functions(queries)


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        build_command_parser(
            "python -m brookmill.llm",
            "Preparing a training corpus.",
            OPERATORS,
            QUERIES,
        ),
        argv,
    )
