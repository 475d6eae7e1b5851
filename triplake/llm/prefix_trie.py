"""The trie of conversations that begin alike, and what sharing their beginnings saves.

Each turn becomes a record of 16 bytes: a digest of role and text, and the length of the text. The
records of a conversation in order are its key, and keys in order visit the trie in preorder. Spark
sorts distinct keys into shards. A shard keeps its part of the trie as balanced parentheses, so that
counts, leaves and savings of all subtrees come from cumulative arrays.

Only nodes on the way to a shard's first or last key can go on in another shard. These spines are
merged at the end: a few nodes per shard, whatever the number of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .parentheses import Tree
from .storage import saved

_RECORD = np.dtype([("digest", ">u8"), ("more", ">u4"), ("bytes", ">u4")])
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NONE = np.iinfo(np.int64).max
#: Conversations whose ids share all but so many last bits are listed in one piece of text.
_ID_BITS = 12

_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_SPINE = "shard long, place long, spine boolean, record binary"


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, key): the records of each conversation's turns, in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    record = F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    keys = turns.select("conv_id", F.struct("turn", record.alias("record")).alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    keys = keys.select("conv_id", F.unhex(F.expr("array_join(t.record, '')")).alias("key"))
    if conversations is not None:
        keys = conversations.select("conv_id").distinct().join(keys, "conv_id", "left")
    return keys.select("conv_id", F.coalesce("key", F.lit(b"")).alias("key"))


def _read_keys(batches: Iterator[pa.RecordBatch]) -> tuple[list[bytes], np.ndarray, np.ndarray, list[str]]:
    """Distinct keys with their number of conversations, smallest id, and digest of all ids."""
    keys, counts, lowest, digests, ids = [], [], [], [], None
    for batch in batches:
        for key, n, low, listed in zip(*(batch[c].to_pylist() for c in ("key", "n", "low", "listed")), strict=True):
            if not keys or key != keys[-1]:
                if keys:
                    digests.append(ids.hexdigest())
                keys.append(key)
                counts.append(0)
                lowest.append(low)
                ids = hashlib.sha256(listed.encode())
            else:
                ids.update(f",{listed}".encode())
            counts[-1] += n
    return keys, np.array(counts, dtype=np.int64), np.array(lowest, dtype=np.int64), [*digests, *([ids.hexdigest()] if keys else [])]


def _batch(nodes: dict[str, np.ndarray | list], **more: np.ndarray | list | pa.Array) -> pa.RecordBatch:
    """Node rows; the largest number stands for no conversation."""
    columns = {}
    for name, values in (nodes | more).items():
        missing = (values == _NONE) if name in ("conv_id", "parent_conv_id") else None
        columns[name] = pa.array(values, mask=missing) if isinstance(values, np.ndarray) else values if isinstance(values, pa.Array) else pa.array(values)
    return pa.RecordBatch.from_pydict(columns)


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard. Those on a spine have sums over what hangs off the spine there, without themselves."""
    keys, counts, lowest, digests = _read_keys(batches)
    if not keys:
        return
    sizes = np.array([len(k) for k in keys]) // _RECORD.itemsize
    records = np.frombuffer(b"".join(keys), dtype=_RECORD)
    begins = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(keys)), sizes)
    level = np.arange(len(records)) - begins[row]
    # A turn makes a new node unless it and all turns before it are those of the key before.
    known = (row > 0) & (level < sizes[row - 1])
    other = np.where(known, begins[row - 1] + level, 0)
    same = known & (records == records[other]) if len(records) else known
    shared = np.minimum.reduceat(np.where(same, sizes[row], level), begins[sizes > 0]) if len(records) else sizes[:0]
    new = level >= np.repeat(shared, sizes[sizes > 0])
    depth = np.append(0, level[new] + 1)
    tree = Tree(depth)
    last = np.zeros(len(keys), dtype=np.int64)  # the node where each key ends
    last[sizes > 0] = np.cumsum(new)[(begins + sizes - 1)[sizes > 0]]
    ending, low = np.zeros(len(depth), dtype=np.int64), np.full(len(depth), _NONE)
    ending[last], low[last] = counts, lowest
    ends = np.full(len(depth), _NO_ENDS, dtype=object)
    ends[last] = digests
    text_bytes = np.append(0, records["bytes"][new].astype(np.int64))
    number, parent = np.arange(len(depth)), tree.parents
    n_convs, low = tree.sums(ending), tree.minima(low)
    children = np.bincount(parent[1:], minlength=len(depth))
    spine = (number <= sizes[0]) | (tree.ends == len(depth))
    leaves = np.where(spine, tree.sums((tree.ends == number + 1) & ~spine), tree.leaves())
    saving = tree.sums(np.where(spine, 0, (n_convs - 1) * text_bytes))
    on_spine = np.flatnonzero(spine)[1:]
    own = {"n_convs": n_convs.copy(), "n_leaves": leaves.copy(), "saved_tokens": saving.copy()}
    for name, values in (("n_convs", n_convs), ("n_leaves", leaves), ("saved_tokens", saving)):
        np.subtract.at(own[name], parent[on_spine], values[on_spine])
    np.subtract.at(children, parent[on_spine], 1)
    above = np.where(parent >= 0, parent, 0)
    hangs = ~spine & spine[above]
    place = pa.array(np.where(spine, number, above), mask=~(spine | hangs))
    raw = [b"", *np.ascontiguousarray(records[new]).view(f"V{_RECORD.itemsize}").tolist()]
    yield _batch(
        {"conv_id": low, "depth": depth, "parent_conv_id": np.where(spine | hangs, _NONE, low[above]), "n_convs": own["n_convs"],
         "n_children": children, "n_leaves": own["n_leaves"], "saved_tokens": own["saved_tokens"], "ends_sha256": pa.array(ends, pa.string())},
        shard=np.full(len(depth), TaskContext.get().partitionId()), place=place, spine=spine,
        record=pa.array([r if s else None for r, s in zip(raw, spine.tolist(), strict=True)], pa.binary()),
    )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spines of all shards, in order; one row per spine row, of which the first of each node is marked."""
    rows = pa.Table.from_batches(list(batches))
    if not len(rows):
        return
    path, node, marks = [], [], []  # the current path as (record, node)
    for depth, record in zip(rows["depth"].to_pylist(), rows["record"].to_pylist(), strict=True):
        found = len(path) > depth and path[depth][0] == record
        if not found:
            path[depth:] = [(record, len(marks))]
            marks.append(len(node))
        node.append(path[depth][1])
    node, first = np.array(node), np.array(marks)
    column = {c: rows[c].to_numpy() for c in ("depth", "n_convs", "n_children", "n_leaves", "saved_tokens")}
    tree = Tree(column["depth"][first])
    total = {c: np.zeros(len(first), dtype=np.int64) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    for name, values in total.items():
        np.add.at(values, node, column[name])
    low = np.full(len(first), _NONE)
    np.minimum.at(low, node, rows["conv_id"].fill_null(_NONE).to_numpy())
    low, n_convs = tree.minima(low), tree.sums(total["n_convs"])
    children = total["n_children"] + np.bincount(tree.parents[1:], minlength=len(first))
    ends = np.full(len(first), _NO_ENDS, dtype=object)
    for k, digest in zip(node.tolist(), rows["ends_sha256"].to_pylist(), strict=True):
        if digest != _NO_ENDS:
            ends[k] = digest
    text_bytes = np.array([int.from_bytes(r[-4:], "big") for r in rows["record"].take(pa.array(first)).to_pylist()], dtype=np.int64)
    saving = tree.sums(total["saved_tokens"] + (n_convs - 1) * text_bytes)
    leaves = tree.sums(total["n_leaves"] + (children == 0))
    above = np.where(tree.parents >= 0, low[np.maximum(tree.parents, 0)], _NONE)
    is_first = np.zeros(len(node), dtype=bool)
    is_first[first] = True
    yield _batch(
        {"conv_id": low[node], "depth": column["depth"], "parent_conv_id": above[node], "n_convs": n_convs[node], "n_children": children[node],
         "n_leaves": leaves[node], "saved_tokens": saving[node], "ends_sha256": pa.array(ends[node], pa.string())},
        shard=rows["shard"].to_numpy(), place=rows["place"].to_numpy(), first=is_first,
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has (conv_id, turn, role, text), ordered by turn (null first; turns with one number by their
    digests); a null role or text is empty, repeated rows are turns of their own, and other columns are
    not read. ``conversations`` may name conversations that have no turn. Without any conversation there
    is no row.

    Columns: conv_id, the smallest member; depth, the number of turns; parent_conv_id; n_convs, members;
    n_children; n_leaves and saved_tokens over the whole subtree, the latter being the text bytes that
    need not be stored or computed again; ends_sha256, a digest of the ids of conversations that end here.
    """
    keys = conversation_keys(turns, conversations).withColumn("bucket", F.shiftright("conv_id", _ID_BITS))
    listed = keys.groupBy("key", "bucket").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("low"),
        F.expr("array_join(transform(sort_array(collect_list(conv_id)), c -> cast(c as string)), ',')").alias("listed"))
    shards = listed.repartitionByRange("key").sortWithinPartitions("key", "bucket")
    nodes = saved(shards.mapInArrow(_shard, f"{_NODE}, {_SPINE}"))
    spines = nodes.where("spine").repartition(1).sortWithinPartitions("shard", "place")
    merged = saved(spines.mapInArrow(_merge, f"{_NODE}, shard long, place long, first boolean"))
    inside = nodes.where("not spine")
    above = merged.select("shard", "place", F.col("conv_id").alias("above"))
    hanging = inside.where("place is not null").join(above, ["shard", "place"]).withColumn("parent_conv_id", F.col("above"))
    return inside.where("place is null").select(_COLUMNS).union(hanging.select(_COLUMNS)).union(merged.where("first").select(_COLUMNS))
