"""Command-line interface for the corpus operators: ``python -m feedtally.llm JOB DATA_DIR``."""

from __future__ import annotations

from collections.abc import Sequence

from feedtally.cli import build_job_parser, run_command
from feedtally.llm.bpe import document_bpe_digests
from feedtally.llm.chat import formatted_conversations
from feedtally.llm.mixing import document_mix
from feedtally.llm.near_duplicates import document_copy_groups
from feedtally.llm.neighbours import embedding_neighbours
from feedtally.llm.quality_classifier import document_quality_scores
from feedtally.llm.quality_rules import document_rule_verdicts
from feedtally.llm.sharding import document_shards
from feedtally.llm.token_counts import document_token_counts
from feedtally.llm.url_filter import page_verdicts

JOBS = (
    page_verdicts,
    document_rule_verdicts,
    document_quality_scores,
    document_copy_groups,
    document_mix,
    document_token_counts,
    document_bpe_digests,
    document_shards,
    formatted_conversations,
    embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        build_job_parser(
            "feedtally.llm",
            "Apply one operator to a whole table of a corpus folder.",
            JOBS,
        ),
        argv,
    )


if __name__ == "__main__":
    main()
