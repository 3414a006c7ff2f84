"""Quality rules: measures against a plain count, certified cutoffs and odd rows."""

import math
import random
from collections import Counter

import pytest

from caudal.llm.quality import binomial_cdf, certify_cutoffs, judge_documents, keep_good, measure


def test_measures_match_a_plain_count():
    dice = random.Random(3)
    for _ in range(200):
        text = "".join(dice.choices(["a ", "b ", "c\n", "|", "A ", "é ", "\n", "!"], k=dice.randint(0, 60)))
        words = [w for w in text.replace("\n", " ").split(" ") if w]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" ")]
        assert measure(text)[:5] == (len(words), sum(map(len, words)), text.count("|"),
                                     len(lines) - len(set(lines)), len(repeated))


def test_binomial_bound():
    assert binomial_cdf(0, 100, 0.02) == pytest.approx(0.98 ** 100)
    assert binomial_cdf(2, 3, 0.5) == pytest.approx(7 / 8)
    assert binomial_cdf(5, 5, 0.5) == 1.0


def _tables(spark, labelled: int):
    """Made-up prose, and text full of symbols."""
    dice = random.Random(1)
    rows = []
    for i in range(labelled):
        words = [f"w{dice.randrange(5000)}" for _ in range(40)]
        rows.append((i, " ".join(w + "#|" if i % 10 == 0 else w for w in words), "xy"[i % 2], 5))
    rows += [(None, None, None, 5), (9999, "", "x", 5), (9999, "too short", "z", 5), (1, rows[1][1], "y", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, measured int")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(labelled)], "doc_id long, quality int")
    return docs, labels


def test_bad_documents_go_and_good_ones_stay(spark):
    docs, labels = _tables(spark, 900)
    verdicts = judge_documents(docs, labels).collect()
    assert len(verdicts) == 904
    assert all(r.kept == (r.doc_id not in (None, 9999) and r.doc_id % 10 > 0) for r in verdicts)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in verdicts)


def test_few_labels_reject_nothing_but_base_failures(spark):
    docs, labels = _tables(spark, 50)
    for known in (labels, labels.limit(0)):
        assert sum(not r.kept for r in judge_documents(docs, known).collect()) == 3
    assert not judge_documents(docs.limit(0), labels).collect()


def test_every_stratum_has_its_own_cutoff(spark):
    """Made-up badness: of the unusual language, 5% of the good documents exceed every level."""
    rows = [("large", 0.0)] * 5000 + [("unusual", 3.0 if k % 20 == 0 else 0.0) for k in range(1000)]
    rows += [("small", 0.0)] * 20 + [(None, 0.0)] * 1000
    found = certify_cutoffs(spark.createDataFrame(rows, "stratum string, badness double"))
    assert found["unusual"] == found["small"] == math.inf
    assert found["large"] == found[None] < 1


def test_labels_and_not_the_grid_choose_the_cutoff(spark):
    """Made-up badness, evenly spread below 0.2."""
    rows = [("x", k / 25_000) for k in range(5000)]
    cutoff = certify_cutoffs(spark.createDataFrame(rows, "stratum string, badness double"))["x"]
    assert 0.195 < cutoff < 0.21 and sum(badness > cutoff for _, badness in rows) <= 0.02 * len(rows)
