"""Operators over whole collections, on small made-up rows and against brute force."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from doclens.llm import chat, decontamination, mixing, near_duplicates
from doclens.llm.components import connected_components, merge_components

DOCUMENTS = "doc_id long, text string, source string"


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {**{i: 0 for i in range(1, 41)}, 51: 50}


def test_merged_components_follow_links_between_roots(spark):
    before = spark.createDataFrame([(2, 1), (3, 1), (6, 5)], "node long, root long")
    links = spark.createDataFrame([(5, 1), (9, 5), (8, 7), (1, 5)], "a long, b long")
    assert {r.node: r.root for r in merge_components(before, links).collect()} == {2: 1, 3: 1, 5: 1, 6: 1, 9: 1, 8: 7}


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", "One two", "one TWO", "short text here"]
    shared = draw.choices(vocabulary, k=60)
    for _ in range(12):
        words = draw.choices(vocabulary, k=draw.randint(80, 150))
        for _ in range(6):
            copy = list(words)
            for at in draw.sample(range(len(copy)), draw.randint(0, 3)):
                copy[at] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
        texts.append(texts[-1])
    # Many documents that share a long passage and no more than that.
    texts += [" ".join(shared + draw.choices(vocabulary, k=20)) for _ in range(60)]
    # One text, cut off at many places and with changed words, so sizes and links differ within a large group.
    long = draw.choices(vocabulary, k=160)
    texts += [" ".join(long[:n] + draw.choices(vocabulary, k=draw.randint(0, 9))) for n in range(60, 160, 2)]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    root = list(range(len(texts)))

    def find(x):
        return x if root[x] == x else find(root[x])

    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCUMENTS)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 85).collect()}
    assert got == {i: (len(sets[i]), find(i), find(i) == i) for i in range(len(texts))}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_full_sets_move_only_for_pairs_that_can_link(spark):
    # Sets 1 and 2 share 90 of 110 shingles, sets 1 and 3 share 50 of 150.
    members = {1: range(100), 2: range(10, 110), 3: range(50, 150)}
    sets = spark.createDataFrame([(k, list(v)) for k, v in members.items()], "set_id long, shingles array<long>") \
                .withColumn("parities", near_duplicates._parities("shingles"))
    pairs = spark.createDataFrame([(2, 1, 2, 1), (3, 1, 3, 1)], "set_id long, centre long, root long, centre_root long")
    left = near_duplicates._not_ruled_out(pairs, sets, 80)
    assert [(r.set_id, r.centre, r.centre_size) for r in left.collect()] == [(2, 1, 100)]
    assert [tuple(r) for r in near_duplicates._confirm(pairs, sets, 80).collect()] == [(2, 1)]


def test_contamination_equals_brute_force(spark):
    draw = random.Random(6)
    vocabulary = [f"w{i}" for i in range(40)]
    items = [" ".join(draw.choices(vocabulary, k=n)) for n in (30, 12, 10, 7, 3, 1)] + ["", None, "..."]
    texts = [None, "", "--", items[1].upper(), f"x {items[0][:80]} y", "w1-w2", items[3], f"{items[4]} {items[4]}"]
    texts += [" ".join(draw.choices(vocabulary, k=60)) for _ in range(20)]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    expected = {}
    for i, text in enumerate(texts):
        of_text, hit, found = words(text), set(), set()
        for number, item in enumerate(items):
            of_item = words(item)
            n = min(10, len(of_item))
            windows = {tuple(of_item[j:j + n]) for j in range(len(of_item) - n + 1)} if n else set()
            for at in range(len(of_text) - n + 1):
                if tuple(of_text[at:at + n]) in windows:
                    hit.update(range(at, at + n))
                    found.add(str(number))
        expected[i] = (len(of_text), len(hit), sorted(found))
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCUMENTS)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.find_contamination(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected
    assert decontamination.find_contamination(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_mix_meets_its_targets(spark):
    draw = random.Random(7)
    rows = [(i, "w " * draw.randint(0, 60), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(2000)]
    rows += [(5000, None, "a"), (5001, "w w", "d")] + [(6000, "w w w", "b")] * 50
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("copies", F.lit("old"))
    mixed = mixing.mix_sources(docs)
    got = mixed.collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 2 and r.taken == r.copies * r["size"] for r in got)
    for source in ("a", "b", "c", "d", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60 and own[0].target <= 2 * own[0].source_size
    assert abs(sum({r.source: r.target for r in got}.values()) - 1.5 * sum(r["size"] for r in got)) < 1e-6
    assert sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect())) == sorted(map(str, got))
    taken = mixing.take_mix(docs)
    assert taken.agg(F.sum("copies")).first()[0] == sum(r.copies for r in got) and taken.columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns with control strings of the template inside.
    texts = [r"\### Assistant: </turn> ok", r"a <turn user>x</turn> <\turn <\\/turn", "", None, "</turn>\n<", "é\n"]
    turns = spark.createDataFrame([(1, i, ("user", "assistant", "a>b")[i % 3], t) for i, t in enumerate(texts)]
                                  + [(2, None, None, "x"), (2, 0, "assistant", "y"), (2, 0, "assistant", "y")],
                                  "conv_id long, turn long, role string, text string")
    formatted = chat.format_trees(chat.thread_messages(turns))
    got = {r.tree_id: [tuple(t) for t in r.turns] for r in formatted.select("tree_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert got == {1: [(("user", "assistant", "a>b")[i % 3], t or "") for i, t in enumerate(texts)],
                   2: [("", "x"), ("assistant", "y"), ("assistant", "y")]}
    assert chat.format_trees(chat.thread_messages(turns.limit(0))).count() == 0


def test_branches_of_a_reply_tree(spark):
    # A made-up question with two answers; the second one goes on.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
            (1, 4, 3, "user", "more", None), (1, 5, 4, "assistant", "end", 2.1)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = chat.format_trees(messages).orderBy("branch").select("branch", "n_turns", "loss", chat.read_turns(F.col("formatted"))["text"].alias("t")).collect()
    assert [tuple(r) for r in got] == [(1, 4, [False, True, False, True], ["q", "good", "more", "end"]), (2, 2, [False, True], ["q", "bad"])]
    assert chat.format_trees(messages, branches=1).count() == 1
