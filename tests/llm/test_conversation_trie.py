"""The conversation trie against one built node by node in memory; all turns are made up."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from fleetwatch.llm import conversation_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, path string, depth int"


def plain_trie(chats):
    """{(conv_id, depth): the other columns} from {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        ends = sorted(c for c in convs if len(chats[c]) == len(node))
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), len(children),
            sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n),
            sha256(",".join(map(str, ends)).encode()).hexdigest())
    return out


def built(spark, rows, conv_ids=None, shards=None):
    turns = spark.createDataFrame(rows, SCHEMA)
    paths = trie.conversation_paths(turns, conv_ids)
    nodes = trie.build_trie(paths, shards).join(trie.end_digests(paths), "node_id", "left")
    found = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                         "saved_tokens", F.coalesce("digest", F.sha2(F.lit(""), 256))).collect()
    result = {(r[0], r[1]): tuple(r)[2:] for r in found}
    assert len(result) == len(found)
    return result


def test_trie_equals_a_plain_one_for_any_number_of_shards(spark):
    rnd = random.Random(4)
    chats = {}
    for c in range(120):
        start = chats[rnd.randrange(c)][:rnd.randint(0, 6)] if c and rnd.random() < .7 else []
        more = [("user", rnd.choice(("a b", "c\x0bd e", "f\xa0g"))) for _ in range(rnd.randint(0, 4))]
        chats[c] = start + more
    chats |= {c: [("user", "the same")] * 5 for c in range(200, 260)}
    chats |= {c: [("user", "long")] * (trie.CUT_TURNS + c - 300) for c in range(300, 306)}
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    rows = [(c, k, r, t, "x", 1) for c, turns in chats.items() for k, (r, t) in enumerate(turns)]
    rnd.shuffle(rows)
    for shards in (1, 3, 16):
        assert built(spark, rows, ids, shards) == plain_trie(chats)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(7, None, None, None, "x", 1), (7, 1, "user", "b c", "x", 1), (8, -4, "", "", "x", 1),
            (None, 1, "user", "nobody's", "x", 1), (9, 2, "user", "b", "x", 1), (9, 2, "user", "b", "x", 1)]
    chats = {7: [("", ""), ("user", "b c")], 8: [("", "")], 9: [("user", "b"), ("user", "b")]}
    assert built(spark, rows) == plain_trie(chats)
    assert built(spark, []) == {}
