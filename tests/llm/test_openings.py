"""The trie of conversation openings equals one built from all prefixes, over made-up chat turns."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from labelforge.llm import prefix_trie
from labelforge.llm.queries import branched

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def sequences(rows):
    found = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            found.setdefault(conv, []).append(((turn is not None, turn or 0), (role or "", text or "")))
    return {c: [item for _, item in sorted(turns, key=lambda t: t[0])] for c, turns in found.items()}


def plain_branches(own):
    taken = {c: zlib.crc32(str(c).encode()) % 9 for c in own}
    return {c: own.get(c - c % 5, [])[:taken[c]] + own[c][taken[c]:] for c in own}


def plain_trie(convs):
    members, children, leaves, saved = {}, {}, {}, {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    for key in sorted(members, key=len, reverse=True):
        below = children.get(key, [])
        leaves[key] = sum(leaves[b] for b in below) or 1
        own = (len(members[key]) - 1) * len(key[-1][1].encode()) if key else 0
        saved[key] = own + sum(saved[b] for b in below)
        if key:
            children.setdefault(key[:-1], []).append(key)
    return sorted((min(m), len(key), min(members[key[:-1]]) if key else -1, len(m), len(children.get(key, [])), leaves[key],
                   saved[key], hashlib.sha256(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(key)).encode())
                   .hexdigest()) for key, m in members.items())


def found(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in map(tuple, df.collect()))


@pytest.fixture(scope="module")
def chats():
    rnd = random.Random(3)
    rows = []
    for conv in range(300):
        if conv % 7 == 3:
            continue  # a family's first may be missing
        for turn in range(rnd.choice([1, 2, 3, 5, 12, 40 if conv % 50 == 0 else 4])):
            rows.append((conv, turn, rnd.choice(["user", "bot"]), rnd.choice(["hi", "grüße", "no"]), "x"))
    rows += [(400, None, None, None, None), (400, 0, "user", "hi", None), (401, 3, "user", "", None),
             (70_000, 0, "user", "hi", None), (None, 0, "user", "hi", None), (402, 0, "us", "erhi", None)]
    return rows


def test_openings_equal_all_prefixes(spark, chats):
    turns = prefix_trie.encode_turns(spark.createDataFrame(chats, SCHEMA).repartition(4))
    assert found(prefix_trie.prefix_trie(turns)) == plain_trie(sequences(chats))
    assert found(prefix_trie.prefix_trie(branched(turns))) == plain_trie(plain_branches(sequences(chats)))


def test_runs_may_begin_anywhere():
    """However a task's turns are cut, its tries hold every opening once per run that covers it."""
    rnd = random.Random(8)
    for _ in range(50):
        trie, counts = prefix_trie.ZFastTrie(2, b"start"), {}
        for conv in range(40):
            turns = [rnd.choice("ab") for _ in range(rnd.randint(1, 9))]
            keys = ["".join(turns[:i + 1]).encode() for i in range(len(turns))]
            trie.insert(keys, [1] * len(keys), conv)
            for k in keys:
                counts.setdefault(k, []).append(conv)
        got = {key: (depth, up, n, least) for depth, key, up, _, n, least in trie.expanded()}
        assert got == {k: (len(k) + 2, k[:-1] or b"start", len(m), min(m)) for k, m in counts.items()}


def test_copies_beyond_a_chunk_of_ids(spark):
    ids = [*range(65_530, 65_545), 1, 200_000]
    ends = spark.createDataFrame([(1, 2, i) for i in ids], "k1 long, k2 long, conv_id long").repartition(3)
    row = prefix_trie.members_digest(ends).first()
    assert row["ends_sha256"] == hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(prefix_trie.encode_turns(spark.createDataFrame([], SCHEMA))).count() == 0
