"""The whole similarity job: shingle and sign once, run the methods, line them up.

``SimilarityRun`` holds the shared intermediate frames of one parameter set:
the shingle sets, the signatures and the families of identical values. Exact
Jaccard and the all-pairs estimate run only when asked; banded LSH always
runs. The shingle sets and signatures are stored in the shared scratch space
when a method first needs them. They are not cached: Spark does not share a
shuffle between two branches of a plan that read a cached frame, so every
self-join would shuffle its rows twice.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcopy.functions.hashing import DEFAULT_SEED, hash_coefficients
from nearcopy.operators.joins import _sets, jaccard_links, jaccard_pairs, minhash_join
from nearcopy.operators.lsh import BandHash, band_count, band_keys, candidate_pairs, lsh_join
from nearcopy.operators.pairs import Families, collapse
from nearcopy.operators.report import compare_methods, format_report
from nearcopy.operators.shingles import drop_short
from nearcopy.operators.signatures import HashFunc, minhash_signatures
from nearcopy.operators.text import check_unique_ids
from nearcopy.sources.workspace import new_folder


@dataclass(frozen=True)
class Settings:
    """Parameters of one run: threshold ``t``, shingle size ``k``, ``H`` hashes, band size ``r``."""

    threshold: float = 0.8
    shingle_size: int = 3
    num_hashes: int = 100
    band_size: int = 4
    do_jaccard: bool = True
    do_minhash: bool = True
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.shingle_size < 1 or self.num_hashes < 1 or self.band_size < 1:
            raise ValueError("shingle_size, num_hashes and band_size must be at least 1")
        if self.threshold <= 0:
            raise ValueError("threshold must be above 0")

    @property
    def n_bands(self) -> int:
        return band_count(self.num_hashes, self.band_size)


class SimilarityRun:
    """Shared frames and the three methods for one corpus and one parameter set.

    ``docs`` has ``id, n_words, words``, one row per id; ``check_ids=True``
    verifies that first. ``hash_funcs`` (one ``Column -> Column`` per signature
    position) and ``band_hash_funcs`` (one per band) replace the built-in hash
    families. ``persist=False`` stores nothing, which suits a result that reads
    the signatures once.
    """

    def __init__(
        self,
        docs: DataFrame,
        settings: Settings = Settings(),
        hash_funcs: Sequence[HashFunc] | None = None,
        band_hash_funcs: Sequence[BandHash] | None = None,
        signature_method: str = "arrow",
        persist: bool = True,
        check_ids: bool = False,
    ) -> None:
        if check_ids:
            check_unique_ids(docs)
        self.settings = settings
        self.hash_funcs = list(hash_funcs) if hash_funcs is not None else None
        self.band_hash_funcs = band_hash_funcs
        self.num_hashes = len(self.hash_funcs) if self.hash_funcs is not None else settings.num_hashes
        self._docs = drop_short(docs, settings.shingle_size).select("id", "n_words", "shingles")
        self._signature_method = signature_method
        self._persist = persist
        self._frames: dict = {}

    def _keep(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The frame ``name``, made and stored once for all methods and settings."""
        if name not in self._frames:
            frame = make()
            if self._persist:
                path = new_folder(frame.sparkSession, name)
                frame.write.parquet(path)
                frame = frame.sparkSession.read.parquet(path)
            self._frames[name] = frame
        return self._frames[name]

    @property
    def shingled(self) -> DataFrame:
        """``id, n_words, shingles`` of the documents with shingles."""
        return self._keep("shingles", lambda: self._docs)

    @property
    def signatures(self) -> DataFrame:
        """``id, signature`` of the documents with shingles."""

        def sign() -> DataFrame:
            shingled = self._frames.get("shingles", self._docs)
            return minhash_signatures(
                shingled, self.settings.num_hashes, self.settings.seed, hash_funcs=self.hash_funcs, method=self._signature_method
            )

        return self._keep("signatures", sign)

    @property
    def families(self) -> Families:
        """Families of documents with identical signatures."""
        return self._families(self.signatures, "signature")

    def _families(self, values: DataFrame, value_col: str) -> Families:
        """``collapse``, with members and copies stored: where copies are few, dropping them shuffles no values."""
        members = self._keep(f"{value_col}-members", lambda: collapse(values, value_col).members)
        copies = self._keep(f"{value_col}-copies", lambda: members.where(F.col("id") != F.col("rep")).select("id"))
        return Families(values.select("id", value_col).join(copies, "id", "left_anti"), members, counted=self._persist)

    def with_settings(self, settings: Settings) -> "SimilarityRun":
        """The same shingles and signatures under another threshold, band size or method choice.

        ``shingle_size``, ``num_hashes`` and ``seed`` must be unchanged.
        """
        same = (settings.shingle_size, settings.num_hashes, settings.seed) == (
            self.settings.shingle_size,
            self.settings.num_hashes,
            self.settings.seed,
        )
        if not same:
            raise ValueError("a shared run needs the same shingle size, hash count and seed")
        other = copy.copy(self)
        other.settings = settings
        return other

    def set_families(self) -> Families:
        """Families of documents with identical shingle sets."""
        return self._families(_sets(self.shingled), "shingles")

    def jaccard_detail(self) -> DataFrame:
        """Exact Jaccard pairs with intersection and union sizes."""
        return jaccard_pairs(self.shingled, self.settings.threshold, self.set_families())

    def jaccard(self) -> DataFrame:
        """``id_a, id_b, sim``: exact Jaccard ``>= t``."""
        return self.jaccard_detail().select("id_a", "id_b", "sim")

    def links(self) -> DataFrame:
        """``id_a, id_b``: as few links as connect what exact Jaccard ``>= t`` connects."""
        return jaccard_links(self.set_families(), self.settings.threshold)

    def minhash(self) -> DataFrame:
        """``id_a, id_b, sim``: signature agreement ``>= t`` over all pairs."""
        return minhash_join(self.signatures, self.settings.threshold, self.num_hashes, self.families)

    def bands(self) -> DataFrame:
        """``id, band, bucket`` of every signed document."""
        return band_keys(self.signatures, self.settings.band_size, self.num_hashes, self.band_hash_funcs)

    def candidates(self) -> DataFrame:
        """``id_a, id_b``: LSH candidate pairs."""
        return candidate_pairs(
            self.signatures,
            self.settings.band_size,
            self.num_hashes,
            self.band_hash_funcs,
            self.families,
        )

    def lsh(self) -> DataFrame:
        """``id_a, id_b, sim``: LSH candidates with agreement ``>= t``."""
        return lsh_join(
            self.signatures,
            self.settings.band_size,
            self.settings.threshold,
            self.num_hashes,
            self.band_hash_funcs,
            families=self.families,
        )

    def comparison(self) -> DataFrame:
        """``id_a, id_b, jaccard, minhash, lsh`` with NULL for methods that did not report."""
        jac = self.jaccard() if self.settings.do_jaccard else None
        est = self.minhash() if self.settings.do_minhash else None
        return compare_methods(jac, est, self.lsh())

    def report(self) -> DataFrame:
        """``pair, jaccard, minhash, lsh`` as text, sorted by pair."""
        return format_report(self.comparison())

    def coefficients(self) -> DataFrame:
        """``position, a, b``: the built-in hash family's coefficients."""
        a, b = hash_coefficients(self.settings.num_hashes, self.settings.seed)
        spark = self._docs.sparkSession
        rows = [(j, a[j], b[j]) for j in range(len(a))]
        return spark.createDataFrame(rows, "position int, a long, b long")


def similarity_report(
    docs: DataFrame,
    settings: Settings = Settings(),
    hash_funcs: Sequence[HashFunc] | None = None,
    band_hash_funcs: Sequence[BandHash] | None = None,
) -> tuple[DataFrame, SimilarityRun]:
    """The formatted report of ``docs`` and the run holding its shared frames."""
    run = SimilarityRun(docs, settings, hash_funcs, band_hash_funcs)
    return run.report(), run


def write_report(report: DataFrame, path: str) -> str:
    """Write a report, sorted by pair, as Parquet to the new folder ``path``."""
    report.orderBy("pair").write.mode("errorifexists").parquet(path)
    return path


def tag(df: DataFrame, **values) -> DataFrame:
    """Prefix ``df`` with literal columns, e.g. a setting id."""
    return df.select(*[F.lit(v).alias(k) for k, v in values.items()], *df.columns)
