"""The trie of conversation prefixes, to see what can be computed once and shared.

Conversations are sorted by their turns, so those with a common beginning stand
next to each other, and cut into shards. Each shard's trie is written as balanced
parentheses: one pair per node, around the pairs of its children. The running
excess of open over closed parentheses, with its minima over blocks, gives each
node's closing parenthesis (``find_close``) and with it the node's subtree.
Counting ``()`` pairs up to both ends gives its leaves, and running sums give what
sharing saves.

Only the nodes on a shard's first and last conversation, its spines, can go on in
another shard. They leave the shard with what hangs below them and are merged by
their prefix. So a first turn or a whole conversation that very many have in
common is spread over as many shards as it fills.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcopy.sources.workspace import new_folder

# For nodes on a spine: key, lineage (keys of the node and all above it), ends (ids that end here, as text), first_end
# (the smallest of them), and sums over what lies below without the spines. For all others the sums are final.
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, "
    "ends_sha256 string, turn_bytes long, parent_key binary, key binary, lineage array<binary>, ends string, first_end long"
)
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def block_minima(excess: np.ndarray) -> list[np.ndarray]:
    """The values, then the minima of blocks of 2, 4, 8 and so on of them."""
    levels = [excess]
    while len(levels[-1]) > 1:
        level = levels[-1]
        if len(level) % 2:
            level = np.append(level, level[-1])
        levels.append(np.minimum(level[::2], level[1::2]))
    return levels


def find_close(levels: list[np.ndarray], opens: np.ndarray) -> np.ndarray:
    """The closing parenthesis of each opening one: the first place behind it with less excess.

    Goes up to the first block that reaches so low, then down to the place in it.
    """
    below = levels[0][opens] - 1
    block, level = opens + 1, np.full(len(opens), -1)
    for k, minima in enumerate(levels):
        for _ in range(2):
            left = np.flatnonzero((level < 0) & (block < len(minima)))
            low = minima[block[left]] <= below[left]
            level[left[low]] = k
            block[left[~low]] += 1
            if not (block[level < 0] % 2).any():
                break
        block[level < 0] //= 2
    for k in range(len(levels) - 1, 0, -1):
        down = np.flatnonzero(level >= k)
        block[down] *= 2
        block[down] += levels[k - 1][block[down]] > below[down]
    return block


def shared_turns(paths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many turns each conversation has in common with the one before it; none for the first."""
    sizes = np.diff(rows)
    row = np.repeat(np.arange(len(sizes)), sizes)
    turn = np.arange(len(paths)) - rows[row]
    before = np.maximum(row - 1, 0)
    there = np.minimum(rows[before] + turn, max(len(paths) - 1, 0))
    same = (row > 0) & (turn < sizes[before]) & (paths[there] == paths)
    shared = sizes.copy()
    np.minimum.at(shared, row[~same], turn[~same])
    return shared if len(sizes) else sizes


def _prefix_keys(path: np.ndarray) -> list[bytes]:
    """A key for each of a conversation's prefixes, the empty one first."""
    prefix = hashlib.blake2b(digest_size=16)
    keys = [prefix.digest()]
    for turn in path:
        prefix.update(turn.tobytes())
        keys.append(prefix.copy().digest())
    return keys


def shard_nodes(ids: np.ndarray, paths: np.ndarray, rows: np.ndarray, turn_bytes: np.ndarray) -> dict[str, list]:
    """The columns of ``NODES`` for one shard of sorted conversations (turns ``rows[i]`` to ``rows[i + 1]``)."""
    n_rows, sizes = len(ids), np.diff(rows)
    shared = shared_turns(paths, rows)
    shared[0] = 0
    opened, closed = sizes - shared, np.concatenate([[0], sizes[:-1] - shared[1:]])
    # The root's parenthesis, then for each conversation what it closes and what it opens, then all that is still open.
    lengths = np.concatenate([[1], np.stack([closed, opened], 1).ravel(), [sizes[-1] + 1]])
    is_open = np.repeat(np.concatenate([[True], np.tile([False, True], n_rows), [False]]), lengths)
    excess = np.cumsum(np.where(is_open, 1, -1))
    opens = np.flatnonzero(is_open)
    closes = find_close(block_minima(excess), opens)
    depth, n_below = excess[opens] - 1, (closes - opens + 1) // 2
    node = np.arange(len(opens))
    after = node + n_below  # nodes stand in the order of their opening parentheses, subtrees without gaps

    written = np.cumsum(lengths)[2:-1:2]  # parentheses up to each conversation's last turn
    first, end = np.searchsorted(written, opens, side="right"), np.searchsorted(written, closes, side="right")
    spine = (first == 0) | (end == n_rows)
    by_depth = np.sort(depth * len(node) + node)
    parent = by_depth[np.maximum(np.searchsorted(by_depth, (depth - 1) * len(node) + node) - 1, 0)] % len(node)
    size = np.zeros(len(node), np.int64)
    size[1:] = turn_bytes[np.arange(len(paths)) - np.repeat(rows[:-1], sizes) >= np.repeat(shared, sizes)]

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(np.where(spine, 0, values))])
        return sums[after] - sums[node]

    n_convs = end - first
    lowest = np.minimum.reduceat(np.append(ids, ids[-1]), np.stack([first, end], 1).ravel())[::2]
    own = np.cumsum(opened)  # the node of each conversation's last turn
    ends = np.searchsorted(own, np.stack([node, node + 1], 1))
    said = [",".join(map(str, ids[a:b].tolist())) if b > a else "" for a, b in ends.tolist()]
    keys = [_prefix_keys(paths[rows[r] : rows[r + 1]]) for r in (0, n_rows - 1)]
    lineage = [keys[int(first[v] > 0)][: depth[v] + 1] if spine[v] else None for v in node.tolist()]
    outer = spine[parent] & (node > 0)
    return {
        "conv_id": lowest,
        "depth": depth,
        "parent_conv_id": pa.array(lowest[parent], mask=spine | outer),
        "n_convs": n_convs,
        "n_children": np.bincount(parent[(node > 0) & ~spine], minlength=len(node)),
        "n_leaves": below(~is_open[opens + 1]),
        "saved_bytes": below((n_convs - 1) * size),
        "ends_sha256": [None if s else hashlib.sha256(e.encode()).hexdigest() if e else NO_ENDS for s, e in zip(spine.tolist(), said, strict=True)],
        "turn_bytes": size,
        "parent_key": [lineage[p][-1] if o else None for p, o in zip(parent.tolist(), outer.tolist(), strict=True)],
        "key": [line and line[-1] for line in lineage],
        "lineage": lineage,
        "ends": [e if s else None for s, e in zip(spine.tolist(), said, strict=True)],
        "first_end": pa.array(ids[np.minimum(ends[:, 0], n_rows - 1)], mask=ends[:, 0] == ends[:, 1]),
    }


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"ends_sha256": pa.string(), "ends": pa.string(), "key": pa.binary(), "parent_key": pa.binary(), "lineage": pa.list_(pa.binary())}
    for batch in batches:
        if batch.num_rows:
            path, sizes = batch.column(1), batch.column(2)
            rows = path.offsets.to_numpy() - path.offsets[0].as_py()
            nodes = shard_nodes(batch.column(0).to_numpy(), path.flatten().to_numpy(), rows, sizes.flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(c, types.get(name, pa.int64())) for name, c in nodes.items()], names=list(nodes))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the sorted texts of each key, read as a stream."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k, text in zip(*(c.to_pylist() for c in batch.columns[:2]), strict=True):
            if k != key:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = k, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield _digests(done)
    if key is not None:
        yield _digests([(key, digest.hexdigest())])


def _digests(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["key", "ends_sha256"])


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``conversations`` has an id and an array of turns with ``role`` and ``text``;
    NULL in either counts as empty, a NULL array as no turns, and rows that repeat
    an id count each; rows without an id are left out. A node's members are the conversations that begin with it.
    Columns: ``conv_id``, the smallest member; ``depth`` in turns;
    ``parent_conv_id``; ``n_convs``, the members; ``n_children``; ``n_leaves``,
    childless nodes from this one down; ``saved_bytes``, what this node and all
    below it save if each member's text but one is reused; and ``ends_sha256``, a
    digest of the ids that end here, ascending with commas. Without conversations
    there is no node. Turns are told apart by 64-bit hashes.
    """
    spark = conversations.sparkSession
    turns = F.coalesce(F.col(f"`{turns_col}`"), F.array())
    text = lambda t: F.coalesce(t["text"], F.lit(""))
    paths = conversations.where(F.col(f"`{id_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.transform(turns, lambda t: F.xxhash64(F.coalesce(t["role"], F.lit("")), text(t))).alias("path"),
        F.transform(turns, lambda t: F.octet_length(text(t)).cast("long")).alias("sizes"),
    )
    stored = new_folder(spark, "trie-shards")
    paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id").mapInArrow(_encoded, NODES).write.parquet(stored)
    nodes = spark.read.parquet(stored)

    spines = (
        nodes.where("key is not null")
        .groupBy("key")
        .agg(
            *[F.min(c).alias(c) for c in ("conv_id", "depth", "turn_bytes")],
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")],
            F.any_value("lineage").alias("lineage"),
        )
        .withColumn("parent_key", F.get("lineage", F.col("depth") - 1))
    )
    kids = spines.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("n_spines"))
    spines = spines.join(kids, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("n_spines", F.lit(0)))
    stored = new_folder(spark, "trie-spines")
    spines.write.parquet(stored)
    spines = spark.read.parquet(stored)
    above = (
        spines.select(
            F.explode("lineage").alias("key"),
            (F.col("n_children") == 0).cast("long").alias("leaf"),
            ((F.col("n_convs") - 1) * F.col("turn_bytes")).alias("saved"),
        )
        .groupBy("key")
        .agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    )
    ends = (
        nodes.where("ends <> ''").select("key", "ends", "first_end")
        .repartition("key").sortWithinPartitions("key", "first_end")
        .mapInArrow(_digested, "key binary, ends_sha256 string")
    )
    parents = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("of_parent"))
    merged = (
        spines.join(above, "key")
        .join(ends, "key", "left")
        .join(parents, "parent_key", "left")
        .select(
            "conv_id", "depth", F.col("of_parent").alias("parent_conv_id"), "n_convs", "n_children",
            (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"), (F.col("saved_bytes") + F.col("saved")).alias("saved_bytes"),
            F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
        )
    )
    whole = nodes.where("key is null")
    inner = whole.where("parent_key is null").select(RESULT)
    outer = whole.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("of_parent")).select(RESULT)
    return inner.unionByName(outer).unionByName(merged)
