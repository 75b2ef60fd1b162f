"""The trie of all conversations' openings: who shares how much of its beginning with whom.

Every prefix of a conversation has a 128-bit key, so equal openings are found by looking keys up. Each
task keeps a z-fast trie of the conversations it reads. A compacted node covers an edge of several turns
and is filed under the key at its handle: the depth on the edge that the highest power of two divides.
A binary search over these depths finds where a conversation leaves the trie. When the task ends, edges
are expanded to one row per depth, and Spark adds up the tasks' rows. Runs of turns enter on their own, so a
conversation may be cut anywhere, and texts themselves are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelforge.llm.components import spread_join
from labelforge.session import materialize

TURNS_HELD = 500_000  # a task's trie is handed on and begun anew beyond this many turns
CHUNK_BITS = 16


def encode_turns(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """(conv_id, turn, a, b, size): two hashes of role and text, null as empty, and the text's UTF-8 bytes."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    return conversations.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("size"))


def opening_keys(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth, from the textless root (0) on: the opening's key and its parent's.

    Spark orders a conversation's turns by external sort, null first and ties by content. Rows whose hash is null
    add no turn, but their conversation exists.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("a").isNull(), F.col("turn").asc_nulls_first(), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own1, own2 = F.xxhash64("depth", "a", "b"), F.xxhash64("b", "depth", "a")
    keyed = turns.withColumn("depth", F.row_number().over(order).cast("long")).withColumns(
        {"own1": own1, "own2": own2}).withColumns(
        {"k1": F.bit_xor("own1").over(so_far), "k2": F.bit_xor("own2").over(so_far), "next": F.lead("a").over(order)})
    zero = F.lit(0).cast("long")
    root = F.struct(zero.alias("depth"), zero.alias("size"), zero.alias("k1"), zero.alias("k2"), zero.alias("up1"),
                    zero.alias("up2"), F.col("a").isNull().alias("is_end"))
    own = F.struct("depth", "size", "k1", "k2", F.col("k1").bitwiseXOR(F.col("own1")).alias("up1"),
                   F.col("k2").bitwiseXOR(F.col("own2")).alias("up2"), F.col("next").isNull().alias("is_end"))
    rows = F.array(F.when(F.col("depth") == 1, root), F.when(F.col("a").isNotNull(), own))
    return keyed.select("conv_id", F.inline(F.array_compact(rows)))


class Node:
    """A compacted node: the edge from depth ``top`` down to its own depth, and who ends or passes here."""

    __slots__ = ("parent", "top", "keys", "sizes", "n", "least")

    def __init__(self, parent: Node | None, top: int, keys: list[bytes], sizes: list[int]):
        self.parent, self.top, self.keys, self.sizes = parent, top, keys, sizes
        self.n, self.least = 0, None

    @property
    def depth(self) -> int:
        return self.top + len(self.keys)

    def add(self, n: int, least: int) -> None:
        self.n += n
        self.least = least if self.least is None else min(self.least, least)


def fattest(above: int, upto: int) -> int:
    """The depth in (above, upto] that the highest power of two divides."""
    return upto & (-1 << ((above ^ upto).bit_length() - 1))


class ZFastTrie:
    """Openings that continue one and the same prefix, ``start`` turns deep."""

    def __init__(self, start: int, key: bytes):
        self.start, self.key = start, key
        self.root = Node(None, 0, [], [])
        self.by_handle: dict[bytes, Node] = {}
        self.by_first: dict[bytes, Node] = {}

    def _file(self, node: Node) -> None:
        self.by_handle[node.keys[fattest(node.top, node.depth) - node.top - 1]] = node
        self.by_first[node.keys[0]] = node

    def exit_node(self, keys: list[bytes]) -> tuple[Node, Node | None]:
        """The deepest node that ``keys`` pass in full, and the one on whose edge they leave, if any."""
        last, low, high = self.root, 0, len(keys)
        while low < high:
            depth = fattest(low, high)
            found = self.by_handle.get(keys[depth - 1])
            if found is None:
                high = depth - 1
            elif found.depth <= len(keys) and found.keys[-1] == keys[found.depth - 1]:
                last, low = found, found.depth
            else:
                return found.parent, found
        return last, self.by_first.get(keys[low]) if low < len(keys) else None

    def insert(self, keys: list[bytes], sizes: list[int], conv_id: int) -> None:
        last, left = self.exit_node(keys)
        if left is not None:
            low, high = 1, min(len(left.keys), len(keys) - left.top)  # the edge's turns in common: one at least
            while low < high:
                middle = (low + high + 1) // 2
                same = left.keys[middle - 1] == keys[left.top + middle - 1]
                low, high = (middle, high) if same else (low, middle - 1)
            last = self._split(left, low)
        if last.depth < len(keys):
            last = Node(last, last.depth, keys[last.depth:], sizes[last.depth:])
            self._file(last)
        last.add(1, conv_id)

    def _split(self, node: Node, at: int) -> Node:
        """Cut a node's edge after ``at`` turns; the upper part becomes a node of its own."""
        upper = Node(node.parent, node.top, node.keys[:at], node.sizes[:at])
        del self.by_handle[node.keys[fattest(node.top, node.depth) - node.top - 1]]
        node.parent, node.top, node.keys, node.sizes = upper, upper.depth, node.keys[at:], node.sizes[at:]
        self._file(upper)
        self._file(node)
        return upper

    def expanded(self) -> Iterator[tuple]:
        """(depth, key, parent's key, size, members, least member) of every opening on every edge."""
        for node in sorted(self.by_first.values(), key=lambda n: n.top, reverse=True):
            node.parent.add(node.n, node.least)
            above = node.parent.keys[-1] if node.parent.keys else self.key
            for i, (key, size) in enumerate(zip(node.keys, node.sizes), self.start + node.top + 1):
                yield i, key, above, size, node.n, node.least
                above = key


def _as_bytes(batch: pa.RecordBatch, names: tuple[str, str]) -> list[bytes]:
    packed = np.stack([batch.column(n).to_numpy() for n in names], axis=1).tobytes()
    return [packed[i:i + 16] for i in range(0, len(packed), 16)]


def _grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert a task's runs of turns batch by batch and return the openings found."""
    tries: dict[tuple[int, bytes], ZFastTrie] = {}
    held = 0

    def openings() -> Iterator[pa.RecordBatch]:
        rows = [row for trie in tries.values() for row in trie.expanded()]
        for at in range(0, len(rows), 50_000):
            depth, key, up, size, n, least = zip(*rows[at:at + 50_000])
            keys = [np.frombuffer(b"".join(k), dtype=np.int64).reshape(-1, 2) for k in (key, up)]
            columns = [pa.array(np.ascontiguousarray(k[:, i])) for k in keys for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c, pa.int64()) for c in (depth, size, n, least))],
                                             names=["k1", "k2", "up1", "up2", "depth", "size", "n", "least"])

    for batch in batches:
        convs, depths = (batch.column(c).to_numpy() for c in ("conv_id", "depth"))
        keys, ups = _as_bytes(batch, ("k1", "k2")), _as_bytes(batch, ("up1", "up2"))
        sizes = batch.column("size").to_pylist()
        new = np.flatnonzero((np.diff(convs) != 0) | (np.diff(depths) != 1)) + 1
        for start, end in zip([0, *new.tolist()], [*new.tolist(), len(keys)]):
            if start < end:
                top = int(depths[start]) - 1
                trie = tries.get((top, ups[start])) or tries.setdefault((top, ups[start]), ZFastTrie(top, ups[start]))
                trie.insert(keys[start:end], sizes[start:end], int(convs[start]))
        held += len(keys)
        if held > TURNS_HELD:
            yield from openings()
            tries, held = {}, 0
    yield from openings()


def members_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending conv_ids per key (k1, k2).

    Ids are joined in chunks of neighbouring numbers first; a task then reads a key's chunks in order, however
    many conversations are copies of each other.
    """
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    chunks = ends.groupBy("k1", "k2", F.shiftright("conv_id", CHUNK_BITS).alias("chunk")).agg(joined.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for k1, k2, ids in zip(*(batch.column(c).to_pylist() for c in ("k1", "k2", "ids"))):
                if key != (k1, k2):
                    if key is not None:
                        done.append((*key, state.hexdigest()))
                    key, state = (k1, k2), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), names=["k1", "k2", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, state.hexdigest())],
                                             names=["k1", "k2", "ends_sha256"])

    in_order = chunks.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "chunk")
    return in_order.select("k1", "k2", "ids").mapInArrow(digest, "k1 long, k2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """All distinct openings of conversations, from ``encode_turns``' rows; an empty table has none.

    Returns per opening: ``conv_id``, its smallest member; ``depth`` in turns; ``parent_conv_id``; ``n_convs``,
    the conversations that begin so; ``n_children``; ``n_leaves``, openings below that nobody continues;
    ``saved_tokens``, the bytes that storing each opening below once would save; ``ends_sha256``, the digest of the
    conversations that end here. Rows that repeat a turn are turns of their own.
    """
    key, up = ["k1", "k2"], ["up1", "up2"]
    paths = materialize(opening_keys(turns), "openings")
    grown = paths.select("conv_id", "depth", "size", *key, *up).mapInArrow(
        _grown, "k1 long, k2 long, up1 long, up2 long, depth long, size long, n long, least long")
    nodes = materialize(grown.groupBy(*key).agg(
        *(F.min(c).alias(c) for c in (*up, "depth", "size", "least")), F.sum("n").alias("n")), "trie-nodes")

    # The nodes whose least member is one conversation form one line down to its end. Sums run up each line, and each
    # line's total is then added to all openings above it.
    children = nodes.where("depth > 0").groupBy(F.col("up1").alias("k1"), F.col("up2").alias("k2")).agg(
        F.count(F.lit(1)).alias("n_children"))
    line = Window.partitionBy("least").orderBy(F.col("depth").desc())
    below = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = materialize(nodes.join(children, key, "left").withColumns({
        "leaves": F.sum(F.col("n_children").isNull().cast("long")).over(below),
        "saved": F.sum((F.col("n") - 1) * F.col("size")).over(below),
        "is_top": F.lead("depth").over(line).isNull()}), "trie-lines")
    tops = lines.where("is_top AND depth > 0").select(F.col("least").alias("conv_id"), F.col("depth").alias("top"),
                                                      "leaves", "saved")
    above = spread_join(paths.select("conv_id", "depth", *key), tops, ["conv_id"], F.col("depth")).where("depth < top")
    raised = above.groupBy(*key).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))

    parents = nodes.select(F.col("k1").alias("up1"), F.col("k2").alias("up2"), F.col("least").alias("parent"))
    whole = spread_join(lines, parents, up, F.struct(*key), "left").join(raised, key, "left").join(
        members_digest(paths.where("is_end").select(*key, "conv_id")), key, "left")
    nothing = F.lit(0).cast("long")
    return whole.select(
        F.col("least").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.coalesce("n_children", nothing).alias("n_children"),
        (F.col("leaves") + F.coalesce("more_leaves", nothing)).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", nothing)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
