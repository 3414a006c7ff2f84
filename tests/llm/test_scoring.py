"""Language-model scores: normalised, equal to a plain count, better than frequencies on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from caudal.llm.scoring import class_counts_table, fit_log_bilinear, score_documents


def test_model_is_normalised_and_learns_the_context():
    dice = np.random.default_rng(0)
    words = [0]
    for _ in range(30_000):
        words.append((words[-1] + 1) % 6 if dice.random() < 0.8 else int(dice.integers(6)))
    w = np.array(words)
    counts = class_counts_table((w[:-2] * 6 + w[1:-1]) * 6 + w[2:], np.ones(len(w) - 2), 6)
    model = fit_log_bilinear(counts)
    u, v = np.divmod(np.arange(36), 6)
    p = np.exp([model.log_probability(u, v, np.full(36, k)) for k in range(6)])
    assert p.sum(0) == pytest.approx(np.ones(36))
    assert p[(v + 1) % 6, np.arange(36)].min() > 0.6


@pytest.mark.parametrize("frequent", [12, 1000])
def test_scores_match_a_plain_count(spark, frequent):
    """Two made-up languages, so that the words before tell something about the next one."""
    dice = random.Random(5)
    texts = []
    for _ in range(400):
        kind = dice.choice("xy")
        texts.append(" ".join(f"{kind}{min(int(dice.expovariate(0.2)), 60)}" for _ in range(dice.randint(0, 40))))
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, None), (7, "X1\tx1\u00a0Q"), (None, "new words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_documents(docs, F.col("doc_id") % 5 == 0, classes=10, frequent=frequent).collect()
    assert len(found) == len(rows)

    def split(text: str | None) -> list[str]:
        return (text or "").lower().replace("\t", " ").split(" ")

    words = {i: [w for w in split(t) if w] for i, t in rows if i != 7}
    counts = Counter(w for i, t in rows if i is None or i % 5 for w in [*filter(None, split(t)), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in found:
        assert r.train_tokens == total and r.held_out == (r.doc_id is not None and r.doc_id % 5 == 0)
        if r.doc_id != 7:
            own = [*words[r.doc_id], None]
            assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
            assert r.base_score == pytest.approx(sum(
                math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own))
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)


def test_rare_words_are_expected_in_their_own_company(spark):
    """Two made-up languages; most of their words are no class of their own, and many are not held in memory."""
    dice = random.Random(3)
    words = [["".join(dice.choices(letters, k=6)) for _ in range(400)] for letters in ("abcde", "vwxyz")]

    def text(kind: int) -> list[str]:
        return [dice.choice(("ba", "xy")[kind]) if dice.random() < 0.3 else
                words[kind][min(int(dice.expovariate(0.01)), 399)] for _ in range(40)]

    texts = [text(i % 2) for i in range(600)]
    # The last texts come again with every second word from the other language.
    mixed = [[a if k % 2 else b for k, (a, b) in enumerate(zip(texts[i], texts[i ^ 1], strict=True))]
             for i in range(500, 600)]
    single = sorted({w for t in texts[:500] for w in t})
    rows = [(i, " ".join(t)) for i, t in enumerate(texts + mixed + [[w] for w in single])]
    found = {r.doc_id: r for r in score_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 500, classes=6, frequent=300,
        groups=8).collect()}
    pure, mixed = ([found[i] for i in ids] for ids in (range(500, 600), range(600, 700)))
    assert sum(r.base_score for r in mixed) == pytest.approx(sum(r.base_score for r in pure))
    tokens = sum(r.n_tokens for r in pure)
    assert sum(r.score - r.base_score for r in pure) > 0.2 * tokens
    assert sum(r.score for r in mixed) < sum(r.score for r in pure) - 0.1 * tokens
    # Texts of one word are some of all texts.
    assert sum(10 ** found[700 + i].score for i in range(len(single))) < 1


def test_without_rows_or_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert not score_documents(docs.limit(0), F.lit(False)).collect()
    row = score_documents(docs, F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)
