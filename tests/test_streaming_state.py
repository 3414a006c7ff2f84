"""Streams count every row once, however late it arrives, and keep bounded histories."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from caudal.schemas import LEDGER
from caudal.streaming import ledger as ledger_stream
from caudal.streaming.store import RunTable


@pytest.fixture()
def tables_read(monkeypatch):
    """How many stored tables each batch reads for its results, by the name of the results' folder."""
    found: dict[str, list[int]] = {}
    write = RunTable.write

    def counted(self, rows, batch_id):
        leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n").splitlines()
        found.setdefault(self.path.rsplit("/", 1)[-1], []).append(sum(line.startswith("Relation ") for line in leaves))
        return write(self, rows, batch_id)

    monkeypatch.setattr(RunTable, "write", counted)
    return found


@pytest.mark.parametrize("stream", ["monthly_balances", "budget_alerts"])
def test_a_batch_reads_its_new_rows_once(spark, scratch, tables_read, stream):
    """Made-up arrivals, with a copy and rows that lack their user or time."""
    at = datetime(2026, 3, 5)
    files = [[("a", "u1", at), ("a", "u1", at), ("b", None, at), ("c", "u1", None)], [("d", "u1", at), ("a", "u1", at), ("e", None, at)]]
    for rows in files:
        full = [(tx, user, "expense", Decimal("2.00"), None, "🎬 Ocio", None, ts, at) for tx, user, ts in rows]
        spark.createDataFrame(full, LEDGER).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        getattr(ledger_stream, f"start_{stream}")(spark, f"{scratch}/src", f"{scratch}/res", f"{scratch}/ckpt").awaitTermination()
    got = getattr(ledger_stream, f"read_{stream}")(spark, f"{scratch}/res").collect()
    values = {"monthly_balances": ("0.00", "4.00", "-4.00"), "budget_alerts": ("wants", "4.00", "0.00", "4.00")}[stream]
    assert [tuple(map(str, r)) for r in got] == [("u1", "2026-03", *values)]
    # The first batch has only its own rows; the second also reads the earlier ones.
    assert tables_read["res"] == [1, 2]


def test_late_rows_and_copies_across_restarts(spark, scratch):
    """Made-up arrivals: a row a week late, a copy in a later file, and a restart between the files."""
    start = datetime(2026, 3, 20)
    source, results, checkpoint = f"{scratch}/src", f"{scratch}/res", f"{scratch}/ckpt"

    def row(tx: str, day: int, kind: str = "income") -> tuple:
        at = start + timedelta(days=day)
        return (tx, "u1", kind, Decimal("1.00"), None, None, None, start, at)

    files = [[row("a", 0), row("b", 9), row("b", 9)], [row("c", 10), row("a", 0)], [row("late", 2), row("no", 3, "gift")],
             [row("no", 3, "gift")]]
    for rows in files:
        spark.createDataFrame(rows, LEDGER).coalesce(1).write.mode("append").parquet(source)
        ledger_stream.start_monthly_balances(spark, source, results, checkpoint).awaitTermination()
    ledger_stream.start_monthly_balances(spark, source, results, checkpoint).awaitTermination()
    got = ledger_stream.read_monthly_balances(spark, results).collect()
    assert [tuple(r) for r in got] == [("u1", "2026-03", Decimal("4.00"), Decimal("0.00"), Decimal("4.00"))]


def test_balances_store_only_what_they_sum(spark, scratch):
    """Made-up arrivals: a row comes again with another category, and without one."""
    at = datetime(2026, 3, 5)
    for category in ["🎬 Ocio", "👕 Ropa", None]:
        row = ("a", "u1", " Expense ", Decimal("2.00"), None, category, None, at, at)
        spark.createDataFrame([row], LEDGER).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        ledger_stream.start_monthly_balances(spark, f"{scratch}/src", f"{scratch}/res", f"{scratch}/ckpt").awaitTermination()
    got = ledger_stream.read_monthly_balances(spark, f"{scratch}/res").collect()
    assert [tuple(map(str, r)) for r in got] == [("u1", "2026-03", "0.00", "2.00", "-2.00")]
    stored = spark.read.parquet(f"{scratch}/res-rows/run=0-0").columns
    assert set(stored) == {"tx_id", "user_id", "month", "kind", "amount", "_batch", "_slot"}


def test_history_keeps_last_turns_of_a_busy_conversation(spark, scratch):
    from caudal.schemas import CHAT_MESSAGES
    from caudal.streaming import history
    # Made-up messages: one busy conversation over three files with exact copies and late
    # turns, a quiet one, and system messages that never enter the history.
    files = [[("busy", t, "user" if t % 2 else "assistant", f"m{t}") for t in range(0, 400, 3)],
             [("busy", t, "user", f"m{t}") for t in range(1, 400, 7)] + [("quiet", 0, "user", "hola")],
             [("busy", 398, "user", "m398"), ("busy", 399, "system", "s"),
              ("busy", 5, "assistant", "m5"), ("quiet", 1, "assistant", None)]]
    source = f"{scratch}/msgs"
    seen = {}
    at = datetime(2026, 1, 1)
    for rows in files:
        spark.createDataFrame([r + (at, at) for r in rows], CHAT_MESSAGES).coalesce(1) \
            .write.mode("append").parquet(source)
        for conv, turn, role, text in rows:
            if role in ("user", "assistant"):
                seen.setdefault(conv, {}).setdefault(turn, (role, text))
    query = history.start_chat_history(spark, source, f"{scratch}/res", f"{scratch}/ckpt", n=8)
    query.awaitTermination()
    got = {r.conv_id: [(m.turn, m.role, m.text) for m in r.messages]
           for r in history.read_chat_history(spark, f"{scratch}/res").collect()}
    want = {c: [(t, *turns[t]) for t in sorted(turns)[-8:]] for c, turns in seen.items()}
    assert got == want


def test_reset_clears_a_conversation(spark, scratch):
    from caudal.schemas import CHAT_MESSAGES
    from caudal.streaming import history
    # Made-up messages: a reset after turn 1, then a late message from before it and a new one.
    at = datetime(2026, 1, 1)
    files = [[("c", 0, "user", "a"), ("c", 1, "assistant", "b"), ("d", 0, "user", "x")],
             [("c", 2, "reset", None)], [("c", 1, "assistant", "b"), ("c", 3, "user", "e")]]
    found = []
    for rows in files:
        spark.createDataFrame([r + (at, at) for r in rows], CHAT_MESSAGES).coalesce(1) \
            .write.mode("append").parquet(f"{scratch}/msgs")
        history.start_chat_history(spark, f"{scratch}/msgs", f"{scratch}/res", f"{scratch}/ckpt").awaitTermination()
        found.append({r.conv_id: [m.text for m in r.messages]
                      for r in history.read_chat_history(spark, f"{scratch}/res").collect()})
    assert found == [{"c": ["a", "b"], "d": ["x"]}, {"c": [], "d": ["x"]}, {"c": ["e"], "d": ["x"]}]


def test_alerts_end_when_later_income_covers_the_spending(spark, scratch):
    """Made-up arrivals: spending on wants above its target, then late income that raises the target."""
    at = datetime(2026, 3, 5)
    files = [[("i1", "u1", "income", Decimal("100.00"), None), ("e1", "u1", "expense", Decimal("40.00"), "🎬 Ocio")],
             [("e1", "u1", "expense", Decimal("40.00"), "🎬 Ocio")], [("i2", "u1", "income", Decimal("50.00"), None)]]
    found = []
    for rows in files:
        full = [(tx, user, kind, amount, None, category, None, at, at) for tx, user, kind, amount, category in rows]
        spark.createDataFrame(full, LEDGER).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        ledger_stream.start_budget_alerts(spark, f"{scratch}/src", f"{scratch}/res", f"{scratch}/ckpt").awaitTermination()
        found.append([tuple(r) for r in ledger_stream.read_budget_alerts(spark, f"{scratch}/res").collect()])
    alert = ("u1", "2026-03", "wants", Decimal("40.00"), Decimal("30.00"), Decimal("10.00"))
    assert found == [[alert], [alert], []]


def test_a_block_that_moves_leaves_its_old_page(spark, scratch):
    """Made-up edits: a block of page a moves to b and back; two versions of a block arrive in one file."""
    from caudal.schemas import KB_BLOCKS, KB_PAGES
    from caudal.streaming import pages as page_stream

    def block(name: str, page: str, text: str) -> tuple:
        return (name, page, None, name, 0, "paragraph", [(text, None, None, None)], {})

    pages = spark.createDataFrame([(p, None, 0, p, p, False) for p in "ab"], KB_PAGES)
    files = [[block("1", "a", "one"), block("2", "a", "old"), block("2", "a", "two")], [block("1", "b", "moved")],
             [block("1", "a", "back")]]
    found = []
    for rows in files:
        spark.createDataFrame(rows, KB_BLOCKS).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        page_stream.start_page_text(spark, f"{scratch}/src", f"{scratch}/blocks", f"{scratch}/texts",
                                    f"{scratch}/ckpt").awaitTermination()
        found.append({r.page_id: r.text for r in page_stream.read_page_text(spark, pages, f"{scratch}/texts").collect()})
    assert found == [{"a": "one\ntwo", "b": ""}, {"a": "two", "b": "moved"}, {"a": "back\ntwo", "b": ""}]


def test_a_batch_works_out_its_blocks_once(spark, scratch, tables_read):
    """Made-up edits: a child and a block without a page, a block without text, and a row that comes twice."""
    from caudal.schemas import KB_BLOCKS, KB_PAGES
    from caudal.streaming import pages as page_stream

    def block(name: str, page: str | None, parent: str | None, text: str | None) -> tuple:
        return (name, page, parent, parent or name, 0, "paragraph", [(text, None, None, None)], {})

    pages = spark.createDataFrame([(p, None, 0, p, p, False) for p in "abc"], KB_PAGES)
    files = [[block("1", "a", None, "one"), block("2", None, "1", "child"), block("3", None, None, "lost"),
              block("4", "b", None, None)], [block("5", "b", None, "five"), block("5", "b", None, "five")]]
    found = []
    for rows in files:
        spark.createDataFrame(rows, KB_BLOCKS).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        page_stream.start_page_text(spark, f"{scratch}/src", f"{scratch}/blocks", f"{scratch}/texts",
                                    f"{scratch}/ckpt").awaitTermination()
        found.append({r.page_id: r.text for r in page_stream.read_page_text(spark, pages, f"{scratch}/texts").collect()})
    assert found == [{"a": "one\n  - child", "b": "", "c": ""}, {"a": "one\n  - child", "b": "five", "c": ""}]
    # Texts come from blocks that were read and brought up to date before, not from the stored tables again.
    assert tables_read["texts"] == [0, 0]


def test_late_messages_extend_and_join_sessions(spark, scratch):
    """Made-up arrivals: a pause of exactly half an hour, copies, a late message that joins two sessions, a restart."""
    from caudal.schemas import CHAT_MESSAGES, CHAT_THREADS
    from caudal.streaming import sessions
    start = datetime(2026, 1, 31, 23, 0)
    threads = spark.createDataFrame([("a", "u", None, start), ("b", "u", None, start), ("c", "v", None, start)], CHAT_THREADS)
    files = [[("a", 0, "user", 0), ("a", 1, "assistant", 20), ("b", 0, "user", 50), ("a", 1, "assistant", 20)],
             [("b", 1, "assistant", 100), ("a", 0, "user", 0), ("c", 0, "system", 0), ("x", 0, "user", 0)],
             [("a", 2, "user", 79), ("c", 1, "user", 5)], [("a", 3, "user", 49)]]
    found = []
    for rows in files:
        full = [(conv, turn, role, None, start + timedelta(minutes=at), start) for conv, turn, role, at in rows]
        spark.createDataFrame(full, CHAT_MESSAGES).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        sessions.start_chat_sessions(spark, f"{scratch}/src", threads, f"{scratch}/res", f"{scratch}/ckpt").awaitTermination()
        found.append(sorted((r.user_id, (r.started_at - start).seconds // 60, (r.ended_at - start).seconds // 60,
                             r.n_messages, r.n_conversations)
                            for r in sessions.read_chat_sessions(spark, f"{scratch}/res").collect()))
    assert found == [[("u", 0, 20, 2, 1), ("u", 50, 50, 1, 1)],
                     [("u", 0, 20, 2, 1), ("u", 50, 50, 1, 1), ("u", 100, 100, 1, 1)],
                     [("u", 0, 20, 2, 1), ("u", 50, 100, 3, 2), ("v", 5, 5, 1, 1)],
                     [("u", 0, 100, 6, 2), ("v", 5, 5, 1, 1)]]
