"""Scalar functions: bit-exact hashes and score formatting, as Column expressions."""

from nearcopy.functions.hashing import (
    DEFAULT_SEED,
    PRIME,
    JavaRandom,
    band_bucket,
    band_bucket_unrolled,
    band_text,
    crc32_int,
    floor5,
    hash_coefficients,
    int32,
    minhash_family,
    minhash_value,
    score_text,
    shingle_hash,
)

__all__ = [
    "DEFAULT_SEED",
    "PRIME",
    "JavaRandom",
    "band_bucket",
    "band_bucket_unrolled",
    "band_text",
    "crc32_int",
    "floor5",
    "hash_coefficients",
    "int32",
    "minhash_family",
    "minhash_value",
    "score_text",
    "shingle_hash",
]
