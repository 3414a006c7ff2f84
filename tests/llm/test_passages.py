"""Shared passages: planted ones are found and cut, other documents stay."""

import random

import numpy as np

from caudal.llm.passages import (align, chain, chain_rising, cut_words, drop_passages, fewest_passages, overlapping,
                                 shared_passages)


def _words(dice: random.Random, count: int) -> list[str]:
    return [f"w{dice.randrange(50_000)}" for _ in range(count)]


def test_chains_rise_and_break_at_long_gaps():
    links = [(0, 100), (10, 110), (22, 121), (15, 5), (500, 600), (510, 610)]
    assert sorted(map(tuple, chain(links)), key=len)[1:] == [((500, 600), (510, 610)), ((0, 100), (10, 110), (22, 121))]


def test_alignment_counts_equal_words_around_a_gap():
    one = np.arange(100, dtype=np.uint32)
    other = np.concatenate([np.arange(900, 910), one[20:50], [777, 778], one[50:90]]).astype(np.uint32)
    assert align(one, other, [(25, 15), (60, 52)]) == [(20, 90, 10, 82, 70)]


def test_planted_passages_are_found(spark):
    dice = random.Random(4)
    exact, fuzzy, short = _words(dice, 60), _words(dice, 90), _words(dice, 35)
    changed = [w if k % 15 else "new" for k, w in enumerate(fuzzy)]
    texts = {k: _words(dice, 200) for k in range(1, 9)}
    for k, at, passage in ((1, 50, exact), (2, 0, exact), (3, 200, exact), (4, 80, fuzzy), (5, 33, changed),
                           (6, 0, short), (7, 9, short)):
        texts[k][at:at] = passage
    rows = [(k, " ".join(w).upper() if k == 3 else "\\n ".join(w), "x") for k, w in texts.items()]
    rows += [(20, rows[7][1], "x"), (20, rows[7][1], "x"), (None, None, "x"), (9, "", "x")]
    docs = spark.createDataFrame([(i, t and t.replace("\\n", "\n"), k) for i, t, k in rows],
                                 "doc_id long, text string, key string")
    found = {(r.doc_id, r.other_id): r for r in shared_passages(docs).collect()}
    assert set(found) == {(2, 1), (3, 1), (5, 4), (20, 8)}
    assert (found[2, 1].start, found[2, 1].stop, found[2, 1].other_start) == (0, 60, 50)
    assert (found[3, 1].start, found[3, 1].stop, found[3, 1].equal_words) == (200, 260, 60)
    assert abs(found[5, 4].start - 33) < 3 and abs(found[5, 4].stop - 123) < 3

    kept = drop_passages(docs)
    assert kept.columns == docs.columns
    left = {r.doc_id: r.text for r in kept.collect()}
    assert set(left) == {None, *range(1, 10)} and left[2].split() == texts[2][60:]
    assert {k: left[k].split() for k in (1, 4, 6, 7, 8)} == {k: texts[k] for k in (1, 4, 6, 7, 8)}
    assert not shared_passages(docs.limit(0)).collect()


def test_changed_passages_match_brute_force(spark):
    """Made-up texts: passages of 50 to 100 words in which every 6th to 10th word is changed."""
    dice = random.Random(8)
    texts = []
    for size in range(50, 101, 10):
        for every in range(6, 11):
            passage = _words(dice, size)
            changed = [w if k % every else "new" for k, w in enumerate(passage)]
            texts += [_words(dice, 40) + p + _words(dice, 40) for p in (passage, changed)]
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")

    def shares(one: list[str], other: list[str]) -> bool:
        """Whether 50 words of both, at the same distance from the start, agree in 40."""
        equal = np.array([a == b for a, b in zip(one, other, strict=True)])
        return np.convolve(equal, np.ones(50), "valid").max() >= 40

    expected = {(k + 1, k) for k in range(0, len(texts), 2) if shares(texts[k], texts[k + 1])}
    assert len(expected) == 30
    assert {(r.doc_id, r.other_id) for r in shared_passages(docs).collect()} == expected


def test_passage_whose_parts_occur_earlier_elsewhere(spark):
    dice = random.Random(9)
    passage = _words(dice, 80)
    parts = [passage[:45], passage[40:], passage, passage]
    # The first two hold 45 and 40 words, less than a passage at 95%.
    texts = [_words(dice, 60) + p + _words(dice, 60) for p in parts]
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    found = shared_passages(docs, min_equal=0.95).collect()
    assert [(r.doc_id, r.other_id, r.start, r.stop, r.equal_words) for r in found] == [(3, 2, 60, 140, 80)]
    assert (3, 2, 60, 140) in {(r.doc_id, r.other_id, r.start, r.stop) for r in shared_passages(docs).collect()}


def test_texts_that_repeat_themselves_share_few_passages(spark):
    """Made-up texts of one phrase, over and over: they agree at every distance, which once gave a row for each."""
    texts = ["red fox " * 150, "red fox " * 300, "new words " + "red fox " * 150]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    held = {1: set(), 2: set()}
    found = shared_passages(docs).collect()
    for r in found:
        assert r.other_id == 0 and r.equal_words >= 0.8 * (r.stop - r.start) >= 40
        held[r.doc_id] |= set(range(r.start, r.stop))
    assert len(found) <= (600 + 302) // 50
    assert held[1] == set(range(600)) and held[2] >= set(range(2, 302))


def test_fewest_passages_hold_all_words():
    found = [(0, 60, 5, 65, 60), (10, 50, 0, 40, 40), (20, 90, 0, 70, 70), (55, 140, 0, 85, 80), (200, 260, 0, 60, 60)]
    assert fewest_passages(found) == [found[0], found[3], found[4]]
    assert not fewest_passages([])


def test_chains_are_grouped_where_both_documents_overlap():
    one, near, apart, later = [(0, 0), (9, 9)], [(12, 4), (15, 7)], [(3, 500), (8, 505)], [(400, 2), (409, 11)]
    assert overlapping([later, apart, near, one], 5) == [[one, near], [apart], [later]]


def test_cutting_keeps_the_text_around():
    assert cut_words(b" a b\n\nc d  e", [(1, 3), (2, 4)]) == b" a e"
    assert cut_words(b"a b", [(0, 2)]) == b""


def test_links_that_all_rise_give_the_same_chains_as_any():
    """A link that fits no chain makes the others take the general way."""
    dice = random.Random(2)
    for _ in range(300):
        links, x, y = [], 0, 0
        for _ in range(dice.randint(1, 12)):
            x, y = x + dice.choice([1, 16, 40, 60, 100]), y + dice.choice([1, 16, 40, 60, 100])
            links.append((x, y))
        alone = (10 ** 6, 0)
        assert chain_rising(links) == chain(links) == [c for c in chain([*links, alone]) if c != [alone]]
