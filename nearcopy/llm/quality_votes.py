"""Document quality by nearest-neighbour voting in a latent space.

A text's terms are its pairs of neighbouring bytes, which show script, case,
punctuation and markup in any language, and how much of its wording repeats.
Weighted term counts of a bounded sample of labelled documents are reduced to a
latent space (singular value decomposition). The sample's vectors are sent to
every task, where each document's cosine similarity with all of them is computed
exactly, in blocks, and the nearest ones vote with their label, weighted by
similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcopy.llm.words import shingles, slices, split_words

# Hashed byte pairs, then: repeated three-word runs, distinct ones, and 1 for every text.
BYTE_PAIRS = 1024
TERMS = BYTE_PAIRS + 3


@dataclass
class Voters:
    """A fitted classifier; ``vectors`` are the labelled documents in the latent space, of length 1."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among each row's nearest labelled documents, by similarity."""
        near = unit(weighted(counts, self.weights) @ self.axes) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        nearest = np.argpartition(near, -k, axis=1)[:, -k:]
        # Cosines lie close together; what counts is how much nearer than the rest a neighbour is.
        votes = np.exp(20 * (np.take_along_axis(near, nearest, 1) - 1)) + 1e-9
        return (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Term counts of each whole text, one row per text; NULL counts as empty."""
    texts = pc.fill_null(texts, "")
    runs, rows = shingles(split_words(texts), 3)
    out = np.zeros((len(texts), TERMS), np.float32)
    for i, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer() or b"", np.uint8).astype(np.uint32)
        pairs = ((data[:-1] << 8 | data[1:]) * np.uint32(0x9E3779B1)) >> np.uint32(22)
        out[i, :BYTE_PAIRS] = np.bincount(pairs, minlength=BYTE_PAIRS)
        distinct = len(np.unique(runs[rows[i] : rows[i + 1]]))
        out[i, BYTE_PAIRS:] = rows[i + 1] - rows[i] - distinct, distinct, 1
    return out


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return unit(np.log1p(counts) * weights)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            counts = pa.array([row.tobytes() for row in term_counts(part.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), counts], names=["label", "counts"])


def fit(labelled: DataFrame, dimensions: int = 64, neighbours: int = 15) -> Voters:
    """Fit on ``label`` (0 or 1) and ``text``. The caller bounds the number of rows; their term counts are collected."""
    rows = labelled.select(F.col("label").cast("double"), "text").mapInArrow(_counter, "label double, counts binary").toPandas()
    if rows.empty:  # one undecided voter
        return Voters(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.full(1, 0.5, np.float32), 1)
    counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, TERMS)
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    terms = weighted(counts, weights)
    axes = np.linalg.eigh((terms.T @ terms).astype(np.float64))[1][:, ::-1][:, :dimensions].astype(np.float32)
    return Voters(weights, axes, unit(terms @ axes), rows["label"].to_numpy(np.float32), neighbours)


def _scorer(voters: Voters) -> Callable:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                for at in range(0, part.num_rows, 512):
                    block = part.slice(at, 512)
                    scores = voters.scores(term_counts(block.column(1)))
                    yield pa.RecordBatch.from_arrays([block.column(0), pa.array(scores.astype(np.float64))], names=["id", "score"])

    return scored


def held_out(id_col: str, one_in: int = 5) -> Column:
    """Whether a document is kept out of training: decided by a checksum of its id."""
    return F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")) % one_in == 0


def quality_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", examples: int = 4000
) -> DataFrame:
    """``id``, ``held_out`` and ``score`` (0 to 1, higher: label 1 is likelier) of every row of ``docs``.

    Learns from at most ``examples`` labelled documents, chosen by a hash of
    their id, none of them held out. Only texts are inputs of a score. NULL and
    empty texts score like the labelled texts that are nearest to having no terms.
    Without any labelled document, every score is 0.5.
    """
    sample = (
        labels.where(F.col(label_col).isNotNull() & ~held_out(id_col))
        .select(F.col(id_col).alias("labelled_id"), F.col(label_col).alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "label")
        .limit(examples)
    )
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    voters = fit(texts.join(F.broadcast(sample), F.col("id") == F.col("labelled_id")).select("label", "text"))
    scores = texts.select(F.col("id").cast("long"), "text").mapInArrow(_scorer(voters), "id long, score double")
    return scores.select("id", held_out("id").alias("held_out"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
