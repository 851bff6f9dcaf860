"""Prefix trie over conversations: which openings they share, and what sharing would save.

Conversations become sequences of turn ids and are dealt into shards by their order, so
those with equal openings lie together.  A shard is a padded matrix of turn ids, sorted by
its columns.  Where a row leaves the row before it, new nodes start, and every figure of a
node is a sum over its rows that needs no more than the length of that shared opening.
Figures of nodes that reach over the edge of a shard are therefore simply added up.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ortsblick.llm.shared import stored

#: Turns in a shard on average, and cells in a padded matrix.
SHARD_TURNS, MATRIX_CELLS = 250_000, 20_000_000
#: Characters by which repeated turn numbers of one role are ordered before their hashes are.
TIE_CHARACTERS = 32
NO_ENDS = hashlib.sha256(b"").hexdigest()

_PARTIAL = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
            "n_children long, n_leaves long, saved_tokens long, ends string, ends_sha256 string")


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order: a 128-bit id and the number of words of each.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are
    ignored.  Turns are ordered by number, null first; repeated numbers by role, then text.
    A null role or text counts as empty.  Rows without ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(TIE_CHARACTERS)).alias("opening"),
                    F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    return (conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("entry"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["a"], t["b"], t["words"])).alias("turns")))


def _blocks(codes, starts, lengths, ids):
    """Row numbers of each padded matrix, in the order of the sequences."""
    if len(lengths) * int(lengths.max(initial=0)) <= MATRIX_CELLS:
        yield np.arange(len(lengths))
        return
    # Big-endian codes compare like the sequences that they spell.
    spelt = codes.astype(">i4")
    order = sorted(range(len(lengths)), key=lambda r: (spelt[starts[r]:starts[r] + lengths[r]].tobytes(), ids[r]))
    at, widest = 0, 0
    for k, row in enumerate(order):
        widest = max(widest, int(lengths[row]))
        if k > at and (k + 1 - at) * widest > MATRIX_CELLS:
            yield np.array(order[at:k])
            at, widest = k, int(lengths[row])
    yield np.array(order[at:])


def _path_keys(pairs: np.ndarray) -> list[bytes]:
    """A key for each node on the way from the root along a sequence of turn ids."""
    running = hashlib.blake2b(digest_size=16)
    keys = [running.digest()]
    for pair in pairs:
        running.update(pair.tobytes())
        keys.append(running.digest())
    return keys


def _shard_nodes(rows: pa.Table) -> pa.Table:
    """Nodes of one shard; those that may continue in another shard have a ``key`` and partial sums.

    Of the rows, the one without ``conv_id`` is the last sequence of the shard before.
    """
    turns = rows["turns"].combine_chunks()
    lengths = turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    pairs = np.stack([turns.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("a", "b")], axis=1)
    words = turns.flatten().field("words").to_numpy(zero_copy_only=False)
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    codes = np.zeros(len(pairs), np.int32)
    codes[order] = 1 + np.cumsum(np.concatenate([[False], (np.diff(pairs[order], axis=0) != 0).any(axis=1)])[:len(pairs)])

    conv = rows["conv_id"].combine_chunks()
    known = ~conv.is_null().to_numpy(zero_copy_only=False)
    ids = conv.fill_null(0).to_numpy()
    before = None
    for row in np.flatnonzero(~known):
        before = codes[starts[row]:starts[row] + lengths[row]]
    own = np.flatnonzero(known)
    found = []
    for block in _blocks(codes, starts[own], lengths[own], ids[own]):
        block = own[block]
        sizes, width = lengths[block], int(lengths[block].max(initial=0))
        line = np.repeat(np.arange(len(block)), sizes)
        place = np.arange(len(line)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        source = np.repeat(starts[block], sizes) + place
        matrix = np.zeros((len(block), width), np.int32)
        matrix[line, place] = codes[source]
        counted = np.zeros((len(block), width + 1), np.int64)
        counted[line, place + 1] = words[source]
        order = np.lexsort((ids[block], *matrix.T[::-1]))
        matrix, counted, block = matrix[order], np.cumsum(counted[order], axis=1), block[order]
        found += _matrix_nodes(matrix, lengths[block], ids[block], counted, before,
                               lambda row, block=block: _path_keys(pairs[starts[block[row]]:][:lengths[block[row]]]))
        before = codes[starts[block[-1]]:starts[block[-1]] + lengths[block[-1]]]
    return pa.concat_tables(found)


def _matrix_nodes(matrix, sizes, ids, words, before, path_keys) -> list[pa.Table]:
    """Nodes of a sorted matrix of turn codes, one table for each depth.

    ``words`` holds running word counts of each row, ``before`` the sequence that precedes
    the first row, if any.
    """
    count, width = matrix.shape
    changed = np.ones((count, width), bool)
    changed[1:] = matrix[1:] != matrix[:-1]
    if before is not None:
        padded = np.zeros(width, np.int32)
        padded[:len(before)] = before[:width]
        changed[0] = matrix[0] != padded
    starts = np.logical_or.accumulate(changed, axis=1)
    shared = np.minimum(width - starts.sum(axis=1), sizes)  # turns in common with the row before
    earlier = np.concatenate([[-1 if before is None else len(before)], sizes[:-1]])
    if before is None:
        shared[0] = -1
    grows = sizes > shared
    new_leaf = grows & (shared != earlier)  # a row that continues the one before takes its leaf's place
    if before is None:
        new_leaf[0] = True
    first_keys, last_keys = path_keys(0), path_keys(count - 1)
    tables, above = [], None
    for depth in range(width + 1):
        rows = np.flatnonzero(sizes >= depth)
        begins = np.zeros(len(rows), bool) if depth == 0 else starts[rows, depth - 1].copy()
        begins[0] = True
        begin = np.flatnonzero(begins)
        mutual, head = shared[rows], rows[begin]
        total = lambda values, begin=begin: np.add.reduceat(values.astype(np.int64), begin)
        smallest = np.minimum.reduceat(ids[rows], begin)
        saved = np.maximum(words[rows, np.maximum(mutual, 0)] - words[rows, max(depth - 1, 0)], 0)
        keys = np.full(len(begin), None, object)
        if rows[0] == 0 and shared[0] >= depth:
            keys[0] = first_keys[depth]
        if rows[-1] == count - 1:
            keys[-1] = last_keys[depth]
        ending = total(sizes[rows] == depth)
        ends, digests = np.full(len(begin), None, object), np.full(len(begin), NO_ENDS, object)
        for k in np.flatnonzero(ending):
            text = ",".join(map(str, ids[head[k]:head[k] + ending[k]].tolist()))
            if keys[k] is None:
                digests[k] = hashlib.sha256(text.encode()).hexdigest()
            else:
                ends[k] = text
        parents, parent_keys = np.zeros(len(begin), np.int64), np.full(len(begin), None, object)
        if above is not None:
            up = np.searchsorted(above[0], head, "right") - 1
            parents, parent_keys = above[1][up], above[2][up]
        no_parent = np.array([k is not None for k in parent_keys]) | (depth == 0)
        tables.append(pa.table({
            "key": pa.array(keys, pa.binary()), "parent_key": pa.array(parent_keys, pa.binary()),
            "depth": np.full(len(begin), depth), "conv_id": smallest, "parent_conv_id": pa.array(parents, mask=no_parent),
            "n_convs": np.diff(np.append(begin, len(rows))), "n_children": total((mutual <= depth) & (sizes[rows] > depth)),
            "n_leaves": total(np.where(depth > mutual, True, new_leaf[rows])), "saved_tokens": total(saved),
            "ends": pa.array(ends, pa.string()), "ends_sha256": pa.array(digests, pa.string())}))
        above = (head, smallest, keys)
    return tables


def _joined_digests(frames):
    """Digest of the ``ends`` of each key, whose pieces come in order; one piece is held at a time."""
    key, digest = None, None
    for frame in frames:
        done = []
        for row in frame.itertuples(index=False):
            if row.key != key:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = row.key, hashlib.sha256(row.ends.encode())
            else:
                digest.update(("," + row.ends).encode())
        yield pd.DataFrame(done, columns=["key", "digest"])
    if key is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "digest"])


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row for each distinct opening of ``sequences`` (as from ``turn_sequences``), the empty one included.

    ``conv_id`` is the smallest conversation that starts with the opening and
    ``parent_conv_id`` that of the opening one turn shorter; ``depth`` counts turns,
    ``n_convs`` conversations, ``n_children`` openings one turn longer and ``n_leaves``
    those below that nothing continues.  ``saved_tokens`` is the number of words that need
    not be processed again if each opening at or below the node is processed once.
    ``ends_sha256`` is the digest of the ascending, comma-joined ids that end here.

    Equal conversations may hold any share of the rows: their ids split them over shards.
    Conversations without turns end at the root; without conversations there are no nodes.
    One conversation is handled by one task.
    """
    held = stored(sequences.select("conv_id", "turns"), "turn-sequences")
    turns = held.agg(F.sum(F.size("turns"))).first()[0] or 0
    shards = max(sequences.sparkSession.sparkContext.defaultParallelism, turns // SHARD_TURNS + 1)
    dealt = stored(held.repartitionByRange(shards, "turns", "conv_id").withColumn("shard", F.spark_partition_id()), "shards")
    # One row per shard: the last sequence of the one before.
    last = dealt.groupBy("shard").agg(F.max("turns").alias("turns"))
    before = last.select(F.lit(None).cast("long").alias("conv_id"), "turns",
                         F.lead("shard").over(Window.orderBy("shard")).alias("shard")).where("shard IS NOT NULL")
    nodes = stored(dealt.union(before).groupBy("shard").applyInArrow(_shard_nodes, _PARTIAL), "trie-nodes")

    edge = nodes.where("key IS NOT NULL")
    digests = (edge.where("ends IS NOT NULL").select("key", "ends").repartition("key")
               .sortWithinPartitions("key", F.substring_index("ends", ",", 1).cast("long")).mapInPandas(_joined_digests, "key binary, digest string"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = stored(edge.groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"),
                                            F.min("conv_id").alias("conv_id"), *sums)
                    .join(digests, "key", "left"), "edge-nodes")
    figures = ["depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    whole = nodes.where("key IS NULL").select("parent_key", "parent_conv_id", *figures, "ends_sha256").union(
        merged.select("parent_key", F.lit(None).cast("long"), *figures, F.coalesce("digest", F.lit(NO_ENDS))))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent"))
    return whole.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "merged_parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
