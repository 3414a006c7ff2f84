"""Chat formatting: round trips, masks and odd rows.  All turns are made up for these tests."""

import hashlib
import os

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from caudal.llm.chat import (chat_tokenizer, conversation_digests, escape, mask_tokens, read_learned,
                             read_turns, render, unescape)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = chat_tokenizer(PATH)
PIECES = st.lists(st.sampled_from(["<", "|", "\\", "<|end|>", "<|turn|>", "<|text|>", "<|endoftext|>",
                                   "a", " ", "\n", "é", "😀", " word"]), max_size=12).map("".join)


@given(PIECES)
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|end|>"]), PIECES), max_size=6))
def test_turns_and_learned_text_come_back(turns):
    text, spans = render(turns)
    code = TOKENIZER.encode(text, add_special_tokens=False)
    places = np.array(code.offsets, np.int64).reshape(-1, 2)
    assert read_turns(text) == turns
    assert read_learned(text, places.ravel(), mask_tokens(places, spans)) == "".join(
        t for r, t in turns if r == "assistant")



def test_conversations_with_nulls_and_repeated_rows(spark):
    rows = [(1, 1, "assistant", "Fine."), (1, 0, "user", "How?"), (1, 1, "assistant", "Fine."),
            (2, 0, None, None), (None, 0, "assistant", "x" * 50_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversation_digests(turns, PATH).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in found.items()} == {1: (3, 10), 2: (1, 0), None: (1, 50_000)}
    assert found[1].loss_sha256 == hashlib.sha256(b"Fine.Fine.").hexdigest()
    assert found[1].turns_sha256 == hashlib.sha256(
        b"user\nHow?\nassistant\nFine.\nassistant\nFine.\n").hexdigest()
    assert not conversation_digests(turns.limit(0), PATH).collect()
