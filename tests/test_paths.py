"""Shared call sequences against listing every run's paths in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from caudal.operators.paths import frequent_paths, run_sequences

STEPS = "run_id string, step int, content string, tool string, args string, error string"
FAILED = "tool_use_failed {'failed_generation': '<function=fix>{}'}"


def test_paths_match_listing_every_run(spark):
    """Made-up runs: structured, written and recovered calls, errors without a call, long runs and rare tools."""
    rng = random.Random(4)
    kinds = [(None, "find", None, "find"), (None, "read", None, "read"), ("<function=add>{}", None, None, "add"),
             ("x", "read", FAILED, "fix"), ("done", None, None, True), (None, None, None, True), ("x", "find", "timeout", False)]
    rows, want, lost = [], Counter(), Counter()
    for run in range(300):
        tools, end = [], None
        for step in range(rng.randint(1, 14)):
            content, tool, error, means = rng.choices(kinds, [5, 5, 3, 2, 1, 1, 1])[0]
            if run == 7 and step == 0:
                content, tool, error, means = None, "rare", None, "rare"
            rows.append((f"r{run}", step * 2, content, tool, None, error))
            if end is None and step < 10:
                if isinstance(means, str):
                    tools.append(means)
                else:
                    end = means
        paths = {" > ".join(c) for n in range(1, len(tools) + 1) for c in combinations(tools, n)}
        want.update(paths)
        lost.update(paths if not end else ())
    rng.shuffle(rows)
    steps = spark.createDataFrame(rows + rows[:50], STEPS)
    got = {r.path: (r.n_runs, r.n_unanswered) for r in frequent_paths(run_sequences(steps)).collect()}
    assert got == {p: (n, lost[p]) for p, n in want.items() if n >= 3} and "rare" not in got


def test_no_runs(spark):
    assert frequent_paths(run_sequences(spark.createDataFrame([], STEPS))).collect() == []
