"""The prefix tree against one built turn by turn in plain Python. All chat turns are made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from veritab.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [t[2:] for t in sorted(own)] for conv, own in turns.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for conv, own in turns.items():
        head = zlib.crc32(str(conv).encode()) % 6
        built = tuple(turns.get(conv - conv % 100, [])[:head] + own[head:])
        ends[built].append(conv)
        for depth in range(len(built) + 1):
            members[built[:depth]].add(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    found = []

    def walk(node):
        leaves, saved = (0 if children[node] else 1), (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        for child in children[node]:
            below = walk(child)
            leaves, saved = leaves + below[0], saved + below[1]
        names = ",".join(map(str, sorted(ends[node])))
        above = min(members[node[:-1]]) if node else None
        sha = hashlib.sha256(names.encode()).hexdigest()
        found.append((min(members[node]), len(node), above, len(members[node]), len(children[node]), leaves, saved, sha))
        return leaves, saved

    if members:
        walk(())
    return sorted(found)


def tree(df, **options):
    return sorted(tuple(r) for r in conversation_trie(df, **options).collect())


def test_equals_plain_tree(spark):
    dice = random.Random(4)
    rows = []
    for conv in [*range(0, 60), *range(100, 130), *range(205, 240)]:  # the third block lacks its first conversation
        for turn in range(dice.randint(1, 8)):
            rows.append((conv, turn if dice.random() < 0.9 else None, dice.choice(["user", "assistant", None]), dice.choice(["", "hé", "yes 😀", None, "no"])))
    rows += rows[:40] + [(None, 1, "user", "lost")]
    rows += [(7, turn, "user", "again and again") for turn in range(150)] + [(8, 3, "user", "x")] * 60
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert tree(df.withColumn("depth", F.lit("other")).withColumn("node", F.lit(1))) == plain_trie(rows)


def test_equal_products_of_different_turns_are_noticed(spark):
    rows = [(c, t, "user", text) for c, texts in ((1, "abcdefgh"), (2, "abcdefhg"), (3, "bacdefgh")) for t, text in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    # With a base of 1, the order of turns does not matter to the product.
    assert tree(df, bases=iter([(1, 1, 1), (1234567, 7654321, 1357911)])) == plain_trie(rows)


def test_given_and_no_conversations(spark, sf001):
    given = spark.read.parquet(os.path.join(sf001, "conversations.parquet"))
    assert tree(given) == plain_trie([tuple(r) for r in given.select("conv_id", "turn", "role", "text").collect()])
    assert tree(given.limit(0)) == []
