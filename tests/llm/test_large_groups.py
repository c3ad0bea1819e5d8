"""Operators on single texts and conversations that are unusually long, against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa

from gridlens.llm import quality, secrets, tool_calls, toxicity


def test_secrets_in_a_long_list_of_hashes(spark):
    # Made-up hashes and tokens, as in a lock file.
    digest = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    text = "\n".join(f"{digest(i)}  file{i} token={digest(-i)[:20].upper()}q" for i in range(20_000))
    row = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    expected = [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]{24,}", text)] + [
        (m.start(), 0, m.end()) for m in re.finditer("token=[0-9A-Z]+q", text)]
    assert [tuple(s) for s in row.spans] == sorted(expected)


def _generation(calls, call, seen=()):
    """Longest chain of needs below ``call``; None in a circle or where a needed call is missing."""
    if call not in calls or call in seen:
        return None
    below = [_generation(calls, n, (*seen, call)) for n in set(calls[call])]
    return None if None in below else 1 + max(below, default=-1)


def test_generations_of_random_calls(spark):
    # Made-up calls that build on up to three earlier ones, a few in circles or on calls that don't exist.
    rng = random.Random(9)
    conversations = {}
    for conv in range(60):
        size = rng.randrange(1, 14)
        conversations[conv] = {f"c{k}": [f"c{rng.randrange(k) if rng.random() < 0.95 else rng.randrange(size + 1)}" for _ in range(
            min(k, rng.choice([0, 1, 1, 1, 2, 3])))] for k in range(size)}
    rows = [(conv, call, 1, "t", "{}", after) for conv, calls in conversations.items() for call, after in calls.items()]
    # One long chain, which doubling crosses in a few rounds.
    rows += [(99, f"c{k}", k, "t", "{}", [f"c{k - 1}"] if k else []) for k in range(1000)]
    calls = spark.createDataFrame(rows, "conv_id long, call_id string, turn int, tool string, arguments string, after array<string>")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn int, content string")
    schemas = spark.createDataFrame([], "tool string, parameter string, type string, required boolean")
    for r in tool_calls.link_tool_calls(calls, results, schemas).collect():
        expected = int(r.call_id[1:]) if r.conv_id == 99 else _generation(conversations[r.conv_id], r.call_id)
        assert r.generation == expected, r
        assert r.status == ("unordered" if expected is None else "unanswered")


def test_no_calls(spark):
    calls = spark.createDataFrame([], "conv_id long, call_id string, turn int, tool string, arguments string, after array<string>")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn int, content string")
    schemas = spark.createDataFrame([], "tool string, parameter string, type string, required boolean")
    assert tool_calls.link_tool_calls(calls, results, schemas).collect() == []


def test_single_documents_dont_condemn_their_hosts(spark):
    words = " ".join(f"word{k}" for k in range(40))
    # Made-up hosts with one document each, a tenth of them full of symbols over the strict limit only.
    rows = [(i, words + (" " + "#" * 30 if i % 10 == 0 else ""), f"host{i}") for i in range(1000)]
    verdicts = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert verdicts.where("host_rate > 0.2 or not kept").isEmpty()


def test_matches_are_counted_by_context():
    # A harmless word stands for a lexicon term.
    automaton = toxicity.TermAutomaton(["turnip"], {"turnip"})
    texts = {"you\tturnip\u00a0fool": (1, 0, 0), "you turnyp": (0, 1, 0), 'they said "you turnip" twice': (0, 0, 1), '"turnip"': (0, 0, 1),
             '"one" turnip "two"': (1, 0, 0), "« turnip »": (0, 0, 1), 'the "old turnip of the whole wide world that we all know" is': (1, 0, 0),
             'turnip "x"': (1, 0, 0), "don\u2019t turnip isn\u2019t": (1, 0, 0), "": (0, 0, 0)}
    counts = toxicity.match_counts(pa.array([*texts, None]), automaton)
    assert [tuple(row) for row in counts] == [*texts.values(), (0, 0, 0)]
