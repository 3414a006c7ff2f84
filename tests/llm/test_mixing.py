"""Mixing: targets, Sainte-Lague quotas against a plain count, and odd rows."""

import heapq

import pytest

from caudal.llm.mixing import (cycled_weights, mix_documents, mix_sources, shard_quotas, source_targets,
                               take_words)


def _apportion(votes: dict[str, float], seats: int) -> dict[str, int]:
    won = dict.fromkeys(votes, 0)
    heap = [(-v, k) for k, v in votes.items() if v]
    heapq.heapify(heap)
    for _ in range(seats):
        _, k = heapq.heappop(heap)
        won[k] += 1
        heapq.heappush(heap, (-votes[k] / (2 * won[k] + 1), k))
    return won


@pytest.mark.parametrize("votes", [
    {"a": 53000.0, "b": 24000.0, "c": 23000.0}, {"a": 100.0, **{f"s{i}": 6.0 for i in range(40)}},
    {"a": 99999.0, "b": 1.0, "c": 0.0}, {f"s{i:02}": 10.0 * 1.5 ** i for i in range(25)}])
def test_quotas_are_the_highest_quotients(spark, votes):
    cells = spark.createDataFrame([(0, k, v) for k, v in votes.items()], "shard int, source string, votes double")
    found = {r.source: r.seats for r in shard_quotas(cells, 10).collect()}
    assert found == _apportion(votes, round(sum(votes.values()) / 10))


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 5.0, 10), ("b", 2.0, 100), ("c", 1.0, 90)],
                                  "source string, weight double, size long")
    found = {r.source: r.target for r in source_targets(sizes, 1.5, 2).collect()}
    assert found == pytest.approx({"a": 20, "b": 280 * 2 / 3, "c": 280 / 3})


def test_mix_follows_targets_with_odd_rows(spark):
    rows = [(i, "big" if i % 3 else None, 7 * i % 90) for i in range(600)] + [(1000, "empty", 0), (1001, "big", 40_000)]
    docs = spark.createDataFrame(rows, "key long, source string, size long")
    found = mix_sources(docs, cycled_weights(docs), block=10, shard_words=9000).collect()
    again = mix_sources(docs.repartition(5), cycled_weights(docs), block=10, shard_words=9000).collect()
    assert sorted(found, key=str) == sorted(again, key=str) and len(found) == len(rows)
    taken = {}
    for r in found:
        words = sum((s.stop - s.start) * s.copies for s in r.spans)
        assert words <= 2 * r["size"] and all(0 <= s.start < s.stop <= r["size"] for s in r.spans)
        taken.setdefault((r.source, r.target), []).append(words)
    for (_, target), words in taken.items():
        assert sum(words) == pytest.approx(target, abs=150)
    assert not mix_sources(docs.limit(0), cycled_weights(docs)).collect()


def test_small_source_reaches_its_target_over_many_shards(spark):
    rows = [(i, "small", 15) for i in range(100)] + [(1000 + i, "large", 1000) for i in range(1000)]
    rows.append((5000, "tiny", 15))
    docs = spark.createDataFrame(rows, "key long, source string, size long")
    weights = spark.createDataFrame([("small", 5.0), ("large", 1.0), ("tiny", 5.0)], "source string, weight double")
    taken = {}
    for r in mix_sources(docs, weights, shard_words=5000).collect():
        taken[r.source] = taken.get(r.source, 0) + sum((s.stop - s.start) * s.copies for s in r.spans)
        assert all(s.copies <= 2 for s in r.spans)
    assert taken["small"] == 3000 and taken["tiny"] == 30
    assert abs(taken["large"] - (1.5 * 1_001_515 - 3030)) <= 1


def test_mixed_documents_hold_the_words_taken(spark):
    rows = [(i, "ab"[i % 2], " ".join(f"{i}-{k}" for k in range(50)), i) for i in range(80)]
    rows += [(500, None, None, 0), (501, "a", "", 0), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    mixed = mix_documents(docs, cycled_weights(docs))
    found = mixed.collect()
    assert mixed.columns == docs.columns
    words = {s: sum(len(r.text.split()) for r in found if r.source == s) for s in "ab"}
    assert words == pytest.approx({"a": 4000, "b": 2000}, abs=64)
    assert all(w.startswith(f"{r.doc_id}-") for r in found for w in r.text.split())


def test_taken_words_keep_their_white_space():
    assert take_words(" a b\n c ", [(0, 3)]) == " a b\n c "
    assert take_words("a b\n c d", [(1, 2), (3, 4)]) == "b\n d"
