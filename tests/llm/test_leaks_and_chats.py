"""Benchmark leaks and chat formatting on small rows with known results."""

import random

from fleetwatch.llm import benchmark_leaks, conversations

DOCS = "doc_id bigint, text string, item_id string"
TURNS = "conv_id bigint, turn bigint, role string, text string, prefix int"


def prose(rnd, words):
    """Invented words; no real benchmark is needed."""
    return " ".join("".join(rnd.choice("abdeimno") for _ in range(rnd.randint(3, 8)))
                    for _ in range(words))


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    rnd = random.Random(9)
    items = [prose(rnd, n) for n in (14, 30, 60, 4)]
    near = items[2].split()
    near[1], near[-1] = "other", "words"
    far = items[2].split()
    far[::6] = ["changed"] * len(far[::6])
    docs = [(1, f"{prose(rnd, 200)} {items[0].upper()}, {prose(rnd, 9)}"), (2, items[1]),
            (3, f"{prose(rnd, 5)} {' '.join(near)}"), (4, f"{prose(rnd, 5)} {' '.join(far)}"),
            (5, prose(rnd, 300)), (6, None), (7, ""), (8, prose(rnd, 20_000) + " " + items[3]),
            (9, items[3] + "."), (None, items[0]), (5, prose(rnd, 3))]
    table = spark.createDataFrame([(*d, "x") for d in docs], DOCS)
    bench = spark.createDataFrame([*enumerate(items), (7, None), (None, "a b"), (1, items[1])],
                                  "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(table, bench).collect()}
    assert found == {(1, 0), (2, 1), (3, 2), (9, 3), (None, 0)}
    kept = benchmark_leaks.without_leaks(table, bench)
    assert kept.columns == table.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [4, 5, 5, 6, 7, 8]
    assert benchmark_leaks.find_leaks(table, bench.limit(0)).count() == 0
    assert benchmark_leaks.find_leaks(table.limit(0), bench).count() == 0


def test_every_match_lies_within_the_fingerprint_radius():
    """Windows of 0.8 similarity or more, made by changing words, are all found."""
    rnd = random.Random(10)
    for _ in range(200):
        words = prose(rnd, rnd.randint(12, 80)).split()
        index = benchmark_leaks.ItemIndex([1], [" ".join(words)])
        changed = list(words)
        changed[rnd.choice((0, -1))] = "changed"
        a, b = (benchmark_leaks.Counter(benchmark_leaks.shingle_codes(index.encode(w)).tolist())
                for w in (words, changed))
        assert (benchmark_leaks.similarity(a, b) >= benchmark_leaks.SIMILARITY) == bool(
            index.matches(" ".join(changed)))


def chat(conv_id, *texts):
    """Made-up turns that alternate between two roles."""
    return [(conv_id, k, ("user", "assistant")[k % 2], t, 0) for k, t in enumerate(texts)]


def test_snapshots_collapse_to_the_longest_conversation(spark):
    long = [f"turn {k}" for k in range(600)]
    rows = [*chat(1, "a", "b"), *chat(2, "a", "b", "c", "d"), *chat(3, "a", "b", "c", "d"),
            *chat(4, "a", "x"), *chat(5, "a", "b", "e"), *chat(6, *long[:300]), *chat(7, *long),
            (8, None, None, None, 0), (9, 0, "user", "a", 0), (None, 0, "user", "z", 0),
            (2, 0, "user", "a", 0)]
    table = spark.createDataFrame(rows, TURNS).repartition(3)
    kept = {r.conv_id: r.n_copies for r in conversations.maximal_conversations(
        table.where("conv_id IS NOT NULL")).collect()}
    assert kept == {2: 2, 4: 1, 5: 1, 7: 1, 8: 1}
    texts = {}
    for r in conversations.format_conversations(table).orderBy("conv_id", "part").collect():
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.text
    assert texts.keys() == kept.keys()
    assert texts[4] == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nx<|im_end|>\n"
    assert texts[7].count("<|im_end|>") == 600 and texts[7].index("turn 299<") < texts[7].index("turn 300<")
    assert texts[8] == "<|im_start|>user\n<|im_end|>\n"
    assert conversations.format_conversations(table.limit(0)).count() == 0


def test_only_rows_with_a_leak_go_whatever_their_id(spark):
    item = "which of these seven sensors reads the highest value at noon"
    rows = [(1, f"so {item} then"), (1, "clean text under the same id"), (None, item),
            (None, "clean text without an id"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    kept = benchmark_leaks.without_leaks(docs, items).collect()
    assert sorted(r.text or "" for r in kept) == [
        "", "clean text under the same id", "clean text without an id"]
