"""Token counts, encoding and decoding against the library on whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from caudal.llm import tokenizing
from caudal.llm.tokenizing import Encoder, content_cuts, count_tokens, encode_documents

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
ALPHABET = ["the ", "of", " and", "\n", "  ", "\t", "don't", " 12", "3", "é", "é", "ñandú ", "\xa0",
            " ", "!!", " (", "<|endoftext|>", "<|endof", "😀", "\r\n", " \n ", "Σ", "\x0b", "\x1c", "."]


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts() -> list[str]:
    """Made-up texts with odd white space, marks and special strings."""
    dice = random.Random(7)
    return ["", " ", "\n\n", "x", *("".join(dice.choices(ALPHABET, k=dice.randint(1, 400)))
                                    for _ in range(150)), "a" * 3000, "word " * 2000]


@pytest.mark.parametrize("name", FILES)
def test_units_and_chunks_match_the_library(name):
    whole, encoder = Tokenizer.from_file(_path(name)), Encoder(_path(name))
    assert encoder.by_unit
    for text in _texts():
        expected = whole.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == expected
        assert encoder.decode(encoder.encode(text)) == whole.decode(expected, skip_special_tokens=False)
        assert encoder.count(text) == len(expected)


@pytest.mark.parametrize("name", FILES)
def test_overlapping_chunks_match_the_library(name):
    whole, encoder = Tokenizer.from_file(_path(name)), Encoder(_path(name))
    for text in _texts():
        if text:
            assert encoder.huge(text, 120, 60).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_shared_text_is_cut_alike():
    dice = random.Random(1)
    shared = "".join(dice.choices("abcdefgh ij", k=20_000))
    first, second = content_cuts(shared), content_cuts("another start" + shared)
    assert len(first) > 20 and {c + 13 for c in first} <= set(second)


def test_documents_keep_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (None, "The cat", "c"), (2, "", "b")],
                                 "doc_id long, text string, decoded_text string")
    rows = sorted(encode_documents(docs, _path(FILES[1])).collect(), key=str)
    assert docs.columns[:2] + ["input_ids", "decoded_text"] == rows[0].__fields__
    assert sorted(len(r.input_ids) for r in rows) == [0, 0, 0, 2]
    assert {r.decoded_text for r in rows} == {"", "the</w> cat</w>"}
    counts = count_tokens(docs, _path(FILES[0]), limit=1).collect()
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in counts) == [(0, 0, False)] * 3 + [(7, 2, True)]
    assert not count_tokens(docs.limit(0), _path(FILES[0])).collect()


def test_memory_starts_anew_when_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_UNITS", 5)
    monkeypatch.setattr(tokenizing, "MAX_CHUNK_BYTES", 300)
    whole, encoder = Tokenizer.from_file(_path(FILES[0])), Encoder(_path(FILES[0]))
    for text in _texts()[:60]:
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
