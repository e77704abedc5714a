"""The prefix trie against a plain Python one, on invented conversations."""

import hashlib
import random

import pytest

from tidemark.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, conv_ids string"


def expected_nodes(conversations):
    """Every node by (smallest member, depth), from conversations given as lists of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = {}
    for path, ids in members.items():
        subtree = [other for other in members if other[:len(path)] == path]
        leaves = [other for other in subtree if not any(deeper[:-1] == other for deeper in members if deeper)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in subtree if other)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        found[min(ids), len(path)] = (min(members[path[:-1]]) if path else None, len(ids), sum(deeper[:-1] == path for deeper in members if deeper),
                                      len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return found


def trie_of(spark, conversations):
    rows = [(conv_id, place, role, text, "x", "y") for conv_id, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(conv_id,) for conv_id in conversations], "conv_id long")
    report = prefix_trie.prefix_trie_report(spark.createDataFrame(rows, SCHEMA), ids)
    return {(row.conv_id, row.depth): tuple(row)[2:] for row in report.collect()}


@pytest.mark.parametrize("fan_out", [2, 64])
def test_nodes_of_long_and_short_conversations(spark, monkeypatch, fan_out):
    """Conversations of up to 40 turns fill several blocks; with a fan-out of two, several levels of blocks too."""
    monkeypatch.setattr(prefix_trie, "FAN_OUT", fan_out)
    chosen = random.Random(2)
    common = [(chosen.choice("ua"), "é" * (i % 4)) for i in range(40)]
    conversations = {}
    for conv_id in range(-3, 45):
        shared, length = chosen.choice([0, 3, 8, 9, 16, 25]), chosen.choice([0, 1, 7, 8, 9, 16, 17, 24, 40])
        conversations[conv_id] = common[:min(shared, length)] + [("u", str(chosen.randrange(2))) for _ in range(length - shared)]
    assert trie_of(spark, conversations) == expected_nodes(conversations)


def test_many_equal_conversations_end_at_one_node(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 7)
    conversations = {conv_id: [("user", "hello"), ("assistant", "hi")] for conv_id in range(100)} | {200: [("user", "hello")]}
    assert trie_of(spark, conversations) == expected_nodes(conversations)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "assistant", ""), (1, 0, "assistant", ""), (2, None, "", "first"), (None, 1, "user", "lost")]
    trie, ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    # Turns of conversation 1: "first", two of the assistant, one of the user.  Conversation 2 ends after its first.
    assert {(r.conv_id, r.depth, r.n_convs, r.saved_bytes) for r in trie.collect()} == {(1, 0, 2, 5), (1, 1, 2, 5), (1, 2, 1, 0), (1, 3, 1, 0), (1, 4, 1, 0)}
    assert {tuple(row) for row in ends.collect()} == {(1, 1, 4), (2, 1, 1)}


def test_empty_table(spark):
    report = prefix_trie.prefix_trie_report(spark.createDataFrame([], SCHEMA))
    assert report.collect() == []
