import collections
import hashlib
import random

import pytest

from eventide.llm.jobs import conversation_tree
from eventide.llm.prefix_trees import as_sequences, middle_first, prefix_tree


def plain_tree(conversations):
    """Every beginning of every conversation, by its turns themselves."""
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((
        min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saved[node],
        hashlib.sha256(",".join(str(c) for c in sorted(convs) if conversations[c] == node).encode()).hexdigest(),
    ) for node, convs in members.items())


def found(frame):
    return sorted((tuple(r) for r in frame.collect()), key=lambda r: (r[0], r[1]))


# Made-up chats over few turns, so that beginnings, whole conversations and ids' texts repeat.
def chats(n, seed):
    rng = random.Random(seed)
    turns = [(role, text) for role in ("user", "") for text in ("", "a", "é", "long " * 30)]
    made = {i: tuple(rng.choice(turns) for _ in range(rng.randint(0, 5))) for i in rng.sample(range(10 * n), n)}
    return {i: made[min(made)] if rng.random() < 0.3 else turns for i, turns in made.items()}


@pytest.mark.parametrize("limit", [1, 7, 200_000])
def test_matches_a_plain_tree_whatever_the_shards(spark, limit):
    conversations = chats(400, limit)
    rows = [(i, [(hashlib.md5(repr(t).encode()).digest(), len(t[1].encode())) for t in turns]) for i, turns in conversations.items()]
    sequences = spark.createDataFrame(rows, "conv_id long, turns array<struct<code binary, size long>>")
    assert found(prefix_tree(sequences, limit, limit)) == plain_tree(conversations)


def test_turns_are_put_in_order(spark, tmp_path):
    # Made-up chats: turns out of order, null and repeated turn numbers, null roles and texts.
    rows = [(1, 2, "b", "y", 0), (1, None, None, "x", 0), (1, 2, "a", "z", 0), (2, None, "", "x", 0), (2, 5, "a", "z", 0),
            (2, 6, "b", None, 0), (3, 1, "1:", "", 0), (4, 1, "", "1:", 0), (None, 1, "a", "b", 0)]
    spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int").write.parquet(f"{tmp_path}/conversations.parquet")
    want = {1: (("", "x"), ("a", "z"), ("b", "y")), 2: (("", "x"), ("a", "z"), ("b", "")), 3: (("1:", ""),), 4: (("", "1:"),)}
    assert found(conversation_tree(spark, str(tmp_path))) == plain_tree(want)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree(as_sequences(empty)).count() == 0
    alone = spark.createDataFrame([(7, None), (5, [])], "conv_id long, turns array<struct<code binary, size long>>")
    assert found(prefix_tree(alone)) == plain_tree({7: (), 5: ()})


def test_middle_first_gives_each_once():
    assert list(middle_first(5)) == [2, 1, 0, 4, 3]
    assert sorted(middle_first(100)) == list(range(100))
