"""DataFrame-to-DataFrame operators of the near-duplicate jobs."""

from nearcopy.operators.components import connected_components
from nearcopy.operators.joins import (
    jaccard_join,
    jaccard_pairs,
    minhash_join,
    signature_blocks,
    signature_families,
)
from nearcopy.operators.lsh import (
    band_count,
    band_keys,
    candidate_pairs,
    lsh_buckets,
    lsh_candidates,
    lsh_join,
    shared_buckets,
)
from nearcopy.operators.pairs import Families, collapse, expand, self_pairs
from nearcopy.operators.report import compare_methods, format_report
from nearcopy.operators.scoring import score_jaccard, score_minhash
from nearcopy.operators.shingles import drop_short, explode_shingles, shingle, shingle_texts
from nearcopy.operators.signatures import minhash_signatures, signature_positions
from nearcopy.operators.text import (
    check_unique_ids,
    duplicate_ids,
    keep_latest,
    line_corpus,
    line_ids,
    parse_records,
    quarantine,
    tokenize,
)

__all__ = [
    "Families",
    "band_count",
    "band_keys",
    "candidate_pairs",
    "check_unique_ids",
    "collapse",
    "compare_methods",
    "connected_components",
    "drop_short",
    "duplicate_ids",
    "expand",
    "explode_shingles",
    "format_report",
    "jaccard_join",
    "jaccard_pairs",
    "keep_latest",
    "line_corpus",
    "line_ids",
    "lsh_buckets",
    "lsh_candidates",
    "lsh_join",
    "minhash_join",
    "minhash_signatures",
    "parse_records",
    "quarantine",
    "score_jaccard",
    "score_minhash",
    "self_pairs",
    "shared_buckets",
    "shingle",
    "shingle_texts",
    "signature_blocks",
    "signature_families",
    "signature_positions",
    "tokenize",
]
