"""Run a corpus report: ``python -m runrate.llm <job> <input folder> [options]``."""

from runrate.cli import main
from runrate.llm import queries

REPORTS = (
    queries.document_languages,
    queries.nearest_embeddings,
    queries.secret_findings,
    queries.token_file_index,
    queries.near_duplicates,
    queries.exact_duplicates,
    queries.piece_round_trips,
    queries.token_histogram,
    queries.toxicity_scores,
    queries.packed_pieces,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in REPORTS})
