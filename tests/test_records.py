"""Typed records and maintenance: reference SQL, round trips and a brute-force coercion check."""

from __future__ import annotations

import json
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caudal.operators import records as ops
from caudal.plans import records, reference_sql
from caudal.schemas import PROFILES
from caudal.sources.tables import Tables
from tests.oracle import assert_same

VIEWS = ["patch_profiles", "update_identities", "count_user_records", "migrate_accounts", "get_documents",
         "upsert_documents"]


@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_sql(spark, sf001, name):
    assert_same(getattr(records, name)(spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", VIEWS)
def test_view_on_odd_rows(spark, odd, name):
    assert_same(getattr(records, name)(spark, odd), reference_sql(name), odd)


def test_export_then_import_round_trips(spark, odd):
    profiles = Tables(spark, odd).profiles
    docs = ops.profile_documents(profiles)
    for r in docs.collect():
        parsed = json.loads(r.doc)
        assert set(parsed["fields"]) == set(PROFILES.fieldNames()) - {"user_id"}
    back = ops.read_typed_documents(docs.select("path", "doc"), PROFILES)
    cols = [c for c in PROFILES.fieldNames() if c != "user_id"]
    src = profiles.select(F.col("user_id").alias("doc_id"), *cols).withColumn(
        "created_at", F.date_trunc("second", "created_at"))
    assert back.select("doc_id", *cols).exceptAll(src).count() == 0
    assert src.exceptAll(back.select("doc_id", *cols)).count() == 0


def test_migration_conserves_rows(spark, sf001, scratch):
    t = Tables(spark, sf001)
    records.run_migration(spark, t.profiles, t.ledger, t.chat_threads, t.identity_moves, scratch)
    assert spark.read.parquet(f"{scratch}/ledger").count() == t.ledger.count()
    assert spark.read.parquet(f"{scratch}/chat_threads").count() == t.chat_threads.count()
    rec = spark.read.parquet(f"{scratch}/reconciliation")
    assert rec.filter(~F.col("balanced")).count() == 0


# --- typed inserts: golden cases and a plain-Python version of the same rules --------------------

COLS = dict(ops.TABLE_COLUMNS)


class Pairs(list):
    """Key-value pairs of a JSON object, in text order."""


def _plain(v):
    if isinstance(v, Pairs):
        return {k: _plain(x) for k, x in v}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _py_text(v):
    return v if isinstance(v, str) else json.dumps(_plain(v), ensure_ascii=False, separators=(",", ":"))


def _py_coerce(props: str):
    try:
        pairs = json.loads(props, object_pairs_hook=Pairs)
    except ValueError:
        return "rejected", {}
    if not isinstance(pairs, Pairs):
        return "rejected", {}
    chosen = {}
    for k, v in pairs:
        for name, ctype in ops.TABLE_COLUMNS:
            if ctype in ops.SUPPORTED_TYPES and k.lower() == name.lower():
                chosen[name] = v
    if not chosen:
        return "rejected", {}
    out = {}
    for name, v in chosen.items():
        ctype = COLS[name]
        if v is None and ctype != "checkbox":
            out[name] = None
        elif ctype == "number":
            if isinstance(v, bool):
                out[name] = float(v)
            elif isinstance(v, (int, float)):
                out[name] = float(v)
            elif isinstance(v, str) and re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*", v):
                out[name] = float(v)
            else:
                out[name] = None
        elif ctype == "checkbox":
            out[name] = bool(_plain(v))
        elif ctype == "multi_select":
            out[name] = [_py_text(x) for x in v] if type(v) is list else [_py_text(v)]
        else:
            out[name] = _py_text(v)
    return "accepted", out


def _spark_rows(spark, props):
    df = spark.createDataFrame([(str(i), "t", p) for i, p in enumerate(props)],
                               "row_id string, table_id string, properties string")
    return {int(r.row_id): r for r in ops.coerce_typed_rows(df).collect()}


def _canon(v):
    """JSON text compares by value (key order free); lists element by element."""
    if isinstance(v, list):
        return [_canon(x) for x in v]
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.loads(v)
        except ValueError:
            return v
    return v


def _check(rows, props):
    for i, p in enumerate(props):
        status, exp = _py_coerce(p)
        r = rows[i]
        assert r.status == status, p
        for name, out in ops.OUTPUT_NAMES.items():
            got, want = r[out], exp.get(name)
            assert _canon(got) == _canon(want), (p, name, got, want)


def test_typed_golden_cases(spark):
    props = ['{"AMOUNT": "500"}', '{"amount": "1,000"}', '{"amount": 1, "Amount": 2}', '{"tags": "a,b"}',
             '{"paid": "false"}', '{"paid": 0, "other": 1}', '{"categoria": "x", "calc": 1}',
             '{"Amount": 1, "Amount": 3}', 'not json', '[1, 2]', '{"Paid": [], "Notes": {"a": [1]}}']
    rows = _spark_rows(spark, props)
    assert rows[0].amount == 500.0
    assert rows[1].status == "accepted" and rows[1].amount is None
    assert rows[2].amount == 2.0
    assert rows[3].tags == ["a,b"]
    assert rows[4].paid is True
    assert rows[5].paid is False
    assert rows[6].status == "rejected"
    assert rows[7].amount == 3.0
    assert rows[8].status == "rejected" and rows[9].status == "rejected"
    _check(rows, props)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_rows_match_plain_python(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    props = [r.properties for r in Tables(spark, base).row_inserts.orderBy("row_id").collect()]
    _check(_spark_rows(spark, props), props)


def test_decimal_salary_round_trip(spark):
    df = spark.createDataFrame([("u", Decimal("1234.56"))], "user_id string, salary decimal(18,2)")
    doc = ops.profile_documents(df).first().doc
    assert json.loads(doc) == {"fields": {"salary": {"doubleValue": 1234.56}}}


def test_list_tables_against_plain_python(spark, odd):
    """All table ids in order, each with the first ten declared column names and the full count."""
    from caudal.operators.records import TABLE_COLUMNS
    from caudal.sources.tables import Tables
    got = [tuple(r) for r in records.list_tables(spark, odd).collect()]
    ids = sorted({r.table_id for r in Tables(spark, odd).row_inserts.select("table_id").collect()
                  if r.table_id is not None})
    names = [n for n, _ in TABLE_COLUMNS]
    want = [(i, "Sin título", f"kb://table/{i}", names[:10], len(names)) for i in ids]
    assert [g for g in got if g[0] is not None] == want


def test_list_tables_has_no_limit(spark):
    tables = spark.createDataFrame([(f"t{i:02}", None, "u") for i in range(25)], "table_id string, title string, url string")
    columns = spark.createDataFrame([("t03", 0, "Name")], "table_id string, pos int, name string")
    assert [r.n_columns for r in ops.list_tables(tables, columns).collect()] == [0, 0, 0, 1] + [0] * 21


def test_broadcast_only_after_measuring_bytes(spark):
    import contextlib
    import io
    # Made-up mapping and table; automatic broadcasting is off so only the explicit mark counts.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mapping = spark.createDataFrame([("a", "x"), ("b", "y")], "user_id string, new_id string")
        big = spark.range(1000).selectExpr("CAST(id % 3 AS STRING) AS user_id")

        def plan(m):
            out = io.StringIO()
            with contextlib.redirect_stdout(out):
                big.join(m, "user_id", "left").explain()
            return out.getvalue()
        assert "BroadcastHashJoin" in plan(ops.broadcast_if_small(mapping))
        assert "BroadcastHashJoin" not in plan(ops.broadcast_if_small(mapping, max_bytes=1))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
