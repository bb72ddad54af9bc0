"""Min-wise hash signatures of shingle sets.

Position ``j`` of a signature holds the minimum of ``h_j(x)`` over the
document's shingles ``x``. Two physical forms give identical values:

* ``method="columns"``: explode the shingles and take ``min(h_j(x))`` for each
  ``j`` in one grouped aggregate. Pure Catalyst; it also accepts caller-supplied
  hash functions. Rows of one document are adjacent after the explode, so the
  map-side partial aggregate already reduces them to one row per document.
* ``method="arrow"``: the built-in family evaluated with NumPy on Arrow batches
  (``mapInArrow``), with no shuffle at all. Spark still partitions the work;
  NumPy only vectorises the arithmetic inside each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearcopy.functions.hashing import DEFAULT_SEED, PRIME, hash_coefficients, minhash_value

HashFunc = Callable[[Column], Column]

# Largest number of shingle values hashed at once inside one task.
_CHUNK_VALUES = 1 << 21

_EMPTY_SET_MESSAGE = "cannot sign a document without shingles"


def _require_shingles(shingled: DataFrame) -> DataFrame:
    has = F.coalesce(F.size("shingles"), F.lit(0)) > 0
    return shingled.where(F.when(has, F.lit(True)).otherwise(F.raise_error(F.lit(_EMPTY_SET_MESSAGE))))


def _by_columns(shingled: DataFrame, funcs: Sequence[HashFunc]) -> DataFrame:
    x = F.col("_x")
    exploded = shingled.select("id", F.explode("shingles").alias("_x"))
    mins = [F.min(f(x)).alias(f"_h{j}") for j, f in enumerate(funcs)]
    grouped = exploded.groupBy("id").agg(*mins)
    return grouped.select("id", F.array(*[F.col(f"_h{j}") for j in range(len(funcs))]).alias("signature"))


def _sign_arrow(a: Sequence[int], b: Sequence[int]):
    coef_a = np.array(a, dtype=np.int64)
    coef_b = np.array(b, dtype=np.int64)
    width = len(a)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            sets = batch.column(1)
            n_docs = len(sets)
            offsets = sets.offsets.to_numpy().astype(np.int64)
            values = sets.values.to_numpy(zero_copy_only=False).astype(np.int64)
            lengths = np.diff(offsets)
            if n_docs and (sets.null_count or int(lengths.min()) == 0):
                raise ValueError(_EMPTY_SET_MESSAGE)
            out = np.empty((n_docs, width), dtype=np.int32)
            first = 0
            while first < n_docs:
                last = first + 1
                limit = offsets[first] + _CHUNK_VALUES
                while last < n_docs and offsets[last + 1] <= limit:
                    last += 1
                x = values[offsets[first] : offsets[last]]
                starts = offsets[first:last] - offsets[first]
                for j in range(width):
                    h = np.fmod(coef_a[j] * x + coef_b[j], PRIME).astype(np.int32)
                    out[first:last, j] = np.minimum.reduceat(h, starts)
                first = last
            flat = pa.array(out.reshape(-1), type=pa.int32())
            list_offsets = pa.array(np.arange(0, (n_docs + 1) * width, width, dtype=np.int32))
            signature = pa.ListArray.from_arrays(list_offsets, flat)
            yield pa.RecordBatch.from_arrays([ids, signature], names=["id", "signature"])

    return sign


def _by_arrow(shingled: DataFrame, num_hashes: int, seed: int) -> DataFrame:
    a, b = hash_coefficients(num_hashes, seed)
    source = shingled.select("id", "shingles")
    id_type = source.schema["id"].dataType
    schema = T.StructType(
        [
            T.StructField("id", id_type),
            T.StructField("signature", T.ArrayType(T.IntegerType(), containsNull=False)),
        ]
    )
    return source.mapInArrow(_sign_arrow(a, b), schema)


def minhash_signatures(
    shingled: DataFrame,
    num_hashes: int = 100,
    seed: int = DEFAULT_SEED,
    hash_funcs: Sequence[HashFunc] | None = None,
    method: str = "arrow",
) -> DataFrame:
    """``id, signature array<int>`` for documents with ``id`` and ``shingles``.

    ``hash_funcs`` replaces the built-in family with caller-supplied
    ``Column -> Column`` functions (the signature length is then their count)
    and always uses the column form. A NULL or empty shingle set fails the job,
    as signing it has no meaning; filter short documents first.
    """
    checked = _require_shingles(shingled)
    if hash_funcs is not None:
        if not hash_funcs:
            raise ValueError("hash_funcs must not be empty")
        return _by_columns(checked, list(hash_funcs))
    if num_hashes < 1:
        raise ValueError("num_hashes must be at least 1")
    if method == "arrow":
        return _by_arrow(checked, num_hashes, seed)
    if method == "columns":
        a, b = hash_coefficients(num_hashes, seed)
        funcs = [lambda x, a_j=a_j, b_j=b_j: minhash_value(x, a_j, b_j) for a_j, b_j in zip(a, b)]
        return _by_columns(checked, funcs)
    raise ValueError(f"unknown signature method {method!r}")


def signature_positions(signatures: DataFrame) -> DataFrame:
    """One row per document and position: ``id, position, value``."""
    return signatures.select("id", F.posexplode("signature").alias("position", "value")).select(
        "id", F.col("position").cast("int"), F.col("value").cast("int")
    )
