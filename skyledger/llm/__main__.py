"""Command-line entry point for the corpus jobs."""

from skyledger.cli import main
from skyledger.llm import (
    bpe,
    conversation_repair,
    credentials,
    exports,
    language,
    mixing,
    near_duplicates,
    pseudonyms,
    quality,
    substring_dedup,
    token_alignment,
    toxicity,
    vector_search,
    web_archive,
)

JOBS = {
    "judge": [quality.quality_rules, language.language_id, toxicity.toxicity_scores],
    "protect": [
        pseudonyms.pii_pseudonyms,
        pseudonyms.trial_pseudonyms,
        credentials.secret_scan,
    ],
    "compare": [near_duplicates.near_duplicate_classes, vector_search.top_k_search],
    "clean": [
        substring_dedup.substring_dedup,
        conversation_repair.repair_conversations,
    ],
    "prepare": [web_archive.warc_round_trip, mixing.source_mix],
    "tokenize": [bpe.bpe_round_trip, token_alignment.token_alignment],
    "export": [exports.export_without_repeats, exports.export_token_pairs],
}

if __name__ == "__main__":
    main(by_topic=JOBS)
