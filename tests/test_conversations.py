"""Chat and agent-log views against reference SQL, plus worked parsing examples."""

from __future__ import annotations

import json

import pytest
from caudal.operators import conversations as conv_ops
from caudal.operators import records
from caudal.plans import conversations

VIEWS = ["prepare_messages", "trim_history", "list_chats", "audit_responses", "build_prompts_routes",
         "parse_tool_calls", "recover_failed_calls", "validate_tool_calls", "resolve_runs", "agent_log_report",
         "response_time_report", "audit_chat_figures", "cite_passages"]


# Inline call shapes as a model might print them; made up for the test.
CASES = [
    ('<function=find>{"q": "x"}', "find", {"q": "x"}),
    ('<function=find {"q": "x"} </function>', "find", {"q": "x"}),
    ('<function=read({"id": "p1"})</function>', "read", {"id": "p1"}),
    ("<function=ls>{}", "ls", {}),
    ('{"a":1} <function=find>{"q":"x"}', "find", {"a": 1}),
    ('<function=ins>{"t":"1","v":{"a":5}}', None, None),
    ('<function=find>{"q": "x"', None, None),
    ('use <function=> or <function=find>{"q":"a"}', "find", {"q": "a"}),
]


def test_recovered_call_may_hold_an_apostrophe(spark):
    # Made-up provider errors.
    start = "tool_use_failed {'failed_generation': '<function=find>"
    errors = [start + """{"q": "it's late"}'}""", start + """{"q": "x"}', 'code': 1}""", start + """{"q": "x"}'"""]
    steps = spark.createDataFrame([("r", i, e) for i, e in enumerate(errors)], "run_id string, step int, error string")
    got = {r.step: (r.status, r.args) for r in conv_ops.recover_failed_calls(steps).collect()}
    assert got == {0: ("recovered", '{"q":"it\'s late"}'), 1: ("recovered", '{"q":"x"}'), 2: ("no_generation", None)}


def test_summarize_run(spark):
    # Made-up bulk job outcomes.
    df = spark.createDataFrame([("a", "1", True, None), ("a", "2", False, "zz" + "x" * 100), ("a", "3", False, "b"),
                                ("c", "4", True, None)], "job string, item_id string, ok boolean, error string")
    got = {r.job: (r.n_ok, r.n_failed, r.sample_error) for r in records.summarize_run(df).collect()}
    assert got == {"a": (1, 2, "b"), "c": (1, 0, None)}


def test_prompts_have_system_history_and_message(spark, sf001):
    df = conversations.build_chat_prompts(spark, sf001)
    rows = df.collect()
    assert rows
    for r in rows:
        assert r.messages[0].role == "system" and r.messages[-1].role == "user"
        assert r.tools_enabled == (r.route == "tools")
        assert all(m.role in ("user", "assistant") for m in r.messages[1:-1])


def test_prompts_agree_with_routes_history_and_context(spark, odd):
    """Route and history turns as in build_prompts_routes, the last message is the prepared prompt,
    and the personal route carries the figures that the ledger held (checked on every request)."""
    from caudal.sources.tables import Tables
    t = Tables(spark, odd)
    prompts = {r.request_id: r for r in conversations.build_chat_prompts(spark, odd).collect()}
    routes = {r.request_id: r for r in conversations.build_prompts_routes(spark, odd).collect()}
    prepared = {r.request_id: r.prompt for r in conv_ops.prepare_messages(t.chat_requests)[0].collect()}
    known = {r.request_id: (r.known_income, r.known_expenses) for r in conversations.audit_chat_figures(spark, odd).collect()}
    with_profile = {r.user_id for r in t.profiles.select("user_id").collect()}
    texts = {(r.conv_id, r.turn): (r.role, r.text or "")
             for r in conv_ops.distinct_messages(t.chat_messages).collect()}
    assert prompts and set(prompts) == set(routes) == set(prepared)
    for rid, p in prompts.items():
        route = routes[rid]
        assert p.route == route.route
        assert [(m.role, m.content) for m in p.messages[1:-1]] == [texts[(p.conv_id, turn)]
                                                                  for turn in route.history_turns]
        assert p.messages[-1].content == prepared[rid]
        if p.route == "personal" and p.user_id in with_profile:
            income, expenses = known[rid]
            assert f": ${income:,.2f}\n" in p.messages[0].content and f": ${expenses:,.2f}\n" in p.messages[0].content


@pytest.mark.parametrize("split", [False, True])
def test_append_exchanges_against_plain_python(spark, monkeypatch, split):
    from datetime import datetime, timedelta

    from caudal.operators import numbering
    if split:
        monkeypatch.setattr(numbering, "MAX_GROUP_ROWS", 2)
    # Made-up chat history and resolved exchanges: answered and exhausted runs, padded text,
    # a conversation with no history and one with many exchanges.
    history = [("c1", 0, "user", "hola"), ("c1", 1, "assistant", "hola!"), ("c1", 1, "assistant", "hola!"),
               ("c2", 4, "user", "x")]
    t0 = datetime(2026, 5, 1)
    exchanges = [("c1", t0 + timedelta(minutes=i), f" pregunta {i} ", "answered" if i % 3 else "exhausted",
                  f"respuesta {i}" if i % 3 else None) for i in range(9)]
    exchanges += [("c3", t0, "nueva", "answered", "ok"), ("c2", t0, "\tq ", "exhausted", None)]
    msgs = spark.createDataFrame(history, "conv_id string, turn bigint, role string, text string")
    ex = spark.createDataFrame(exchanges, "conv_id string, ts timestamp, message string, outcome string, "
                                          "answer string")
    got = sorted(tuple(r) for r in conv_ops.append_exchanges(msgs, ex).collect())
    last = {}
    for c, turn, _, _ in history:
        last[c] = max(last.get(c, -1), turn)
    want = []
    for c, _, message, outcome, answer in sorted(exchanges, key=lambda e: (e[0], e[1], e[2].strip())):
        nxt = last.get(c, -1) + 1
        want.append((c, nxt, "user", message.strip()))
        if outcome == "answered":
            want.append((c, nxt + 1, "assistant", answer))
        last[c] = want[-1][1]
    assert got == sorted(want)
    history_after = conv_ops.extended_history(msgs, ex).collect()
    assert sorted(map(tuple, history_after)) == sorted({*history, *want})


def test_audit_limits_per_conversation(spark):
    # Made-up answers of 90 words in two conversations; one has the shorter limit of 80.
    text = " ".join(["palabra"] * 90)
    msgs = spark.createDataFrame([("c1", 1, "assistant", text), ("c2", 1, "assistant", text)],
                                 "conv_id string, turn bigint, role string, text string")
    limits = spark.createDataFrame([("c2", 80)], "conv_id string, limit int")
    got = {r.conv_id: (r.n_words, r.too_long) for r in conv_ops.audit_responses(msgs, limits=limits).collect()}
    assert got == {"c1": (90, False), "c2": (90, True)}
