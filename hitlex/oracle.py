"""DuckDB statements that state the result of a job in plain SQL over the input
tables (registered as views under their table names).

Only jobs whose result does not depend on parsing HTML pages have one; the
others are tested against independent Python computations.
"""

from __future__ import annotations

from hitlex.plans import ingest, lexical
from hitlex.sources import files


def oracle_queries() -> dict[str, str]:
    return {
        "chart_manifest": ingest.MANIFEST_SQL,
        "chart_fetch_check": ingest.CHART_PAGES_WITHOUT_USABLE_FETCH_SQL,
        "fetch_health": ingest.FETCH_OUTCOMES_SQL,
        "refetch_changes": ingest.CHANGED_REFETCHES_SQL,
        "dedupe_tokens": lexical.DEDUPLICATED_TOKENS_SQL,
        "corpus_top_lemmas": lexical.TOP_LEMMAS_BY_PAGES_SQL,
        "lexicon_ambiguity": lexical.AMBIGUOUS_FORMS_SQL,
        "lexicon_coverage": lexical.LEXICON_COVERAGE_SQL,
        "unknown_words": lexical.UNKNOWN_WORDS_SQL,
        "prefix_collisions": lexical.SHARED_PREFIX_KEYS_SQL,
        "tokens_csv_export": files.TOKENS_CSV_ROUND_TRIP_SQL,
    }
