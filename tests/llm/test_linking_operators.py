"""Embeddings, components, tool calls and URL lists against plain restatements on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from marketbars.llm import tool_calls, url_filters
from marketbars.llm.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300), (302, 301), (300, 302), (300, 302), (None, 4), (7, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200} | {i: 300 for i in (300, 301, 302)}
    assert got == want
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


SCHEMAS = {"search": {"query": {"type": "string", "required": True}, "limit": {"type": "integer", "required": False}}}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """Tool calls and answers made up for the test."""
    calls = [
        (1, "c", 1, "search", '{"query": "z", "limit": 3}', "b"), (1, "b", 5, "search", '{"limit":2,"query":"y \\"q\\""}', "a"), (1, "a", 9, "search", '{"query":"x"}', None),
        (1, "a", 10, "search", '{"query":"later"}', None), (2, "a", 1, "search", '{"limit":"2","other":1}', "gone"), (2, "b", 2, "search", "{cut", None),
        (2, "c", 3, "unknown", "{}", None), (3, "p", 1, "search", '{"query":"x"}', "q"), (3, "q", 2, "search", '{"query":"x"}', "p"), (3, "r", 2, "search", '{"query":"x"}', None),
        (None, "a", 1, "search", "{}", None), (4, None, 1, "search", "{}", None), (5, "n", None, None, None, None),
    ]
    results = [(1, "a", 11, "ra"), (1, "a", 12, "again"), (1, "b", 6, None), (1, "c", 2, "rc"), (3, "lost", 7, "?"), (None, "a", 1, "x")]
    made = spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, after string")
    given = spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string")
    rows = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(made, given, SCHEMAS).collect()}
    assert {k: (r.step, r.status) for k, r in rows.items()} == {
        (1, "a"): (0, "linked"), (1, "b"): (1, "linked"), (1, "c"): (2, "linked"), (2, "a"): (0, "invalid"), (2, "b"): (0, "invalid"), (2, "c"): (0, "invalid"),
        (3, "p"): (None, "cyclic"), (3, "q"): (None, "cyclic"), (3, "r"): (0, "unanswered"), (3, "lost"): (None, "orphan"), (5, "n"): (0, "invalid"),
    }
    assert rows[2, "a"].problems == ["missing query", "unknown other", "wrong type of limit"]
    message = rows[1, "b"].message
    assert json.loads(message) == {"id": "b", "name": "search", "arguments": {"limit": 2, "query": 'y "q"'}, "result": None}
    assert message == json.dumps(json.loads(message), sort_keys=True, separators=(",", ":"))
    assert tool_calls.link_tool_calls(made.limit(0), given.limit(0), SCHEMAS).count() == 0


def test_captures_meet_the_entries_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [
        ("ads", "Example.com", "block", day(5)), ("ads", "example.com", "remove", day(10)), ("spam", "example.com", "block", day(8)), ("ok", "www.example.com/news", "allow", day(1)),
        ("ok", "www.example.com/news", "block", day(20)), ("ads", "twice.org", "allow", day(3)), ("ads", "twice.org", "block", day(3)), (None, "example.com", "block", day(1)), ("ads", "x", "other", day(1)),
    ]
    captures = [
        (1, "https://example.com/", day(4), None, False), (2, "http://EXAMPLE.com:80/a?q", day(5), "example.com", True), (3, "http://a.b.example.com", day(9), "example.com", True),
        (4, "http://example.com", day(30), "example.com", True), (5, "https://www.example.com/news/1#x", day(12), "www.example.com/news", False),
        (6, "https://www.example.com/news", day(21), "www.example.com/news", True), (7, "https://www.example.com/newspaper", day(21), "example.com", True),
        (8, "https://notexample.com", day(9), None, False), (9, None, day(9), None, False), (10, "http://example.com", None, None, False), (11, "", day(9), None, False),
        (12, "twice.org", day(3), "twice.org", True), (12, "twice.org", day(3), "twice.org", True),
    ]
    rows = spark.createDataFrame([c[:3] for c in captures], "page_id long, url string, fetched_at timestamp")
    lists = spark.createDataFrame(entries, "list string, pattern string, action string, listed_at timestamp")
    got = sorted((r.page_id, r.pattern, r.blocked) for r in url_filters.filter_captures(rows, lists).collect())
    assert got == sorted((c[0], c[3], c[4]) for c in captures)
    assert {r.page_id: r.lists for r in url_filters.filter_captures(rows, lists).collect()}[3] == ["ads", "spam"]
    assert url_filters.filter_captures(rows, lists.limit(0)).where("blocked").count() == 0
    assert url_filters.filter_captures(rows.limit(0), lists).count() == 0
