"""Run one operator on a directory of tables: ``python -m gridrisk.llm JOB DATA_DIR [options]``."""

from collections.abc import Sequence

from gridrisk import cli
from gridrisk.llm import queries

JOBS = (
    queries.word_piece_counts,
    queries.sentence_piece_digests,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.exact_duplicate_groups,
    queries.near_duplicate_classes,
    queries.document_sketches,
    queries.packed_matrices,
    queries.mixture_pieces,
    queries.hashed_shards,
    queries.shingle_components,
    queries.embedding_clusters,
    queries.whitened_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    cli.main(
        argv,
        cli.build_parser(jobs_by_name, "gridrisk.llm", "Text-corpus jobs on Spark."),
    )


if __name__ == "__main__":
    main()
