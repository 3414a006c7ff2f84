"""Conversations as token ids with a loss mask over the assistant's words.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  The three marks are special tokens, which
the tokenizer never merges with what stands beside them, so a text's tokens begin and end exactly
where the text does.  Inside roles and texts every ``<|`` gets a backslash after the ``<`` (one more
where backslashes stand there already), which no mark has and which reading takes out again.

A conversation is rendered as a whole and encoded once.  The places of the assistant's texts and the
offsets of the tokens are both sorted, so two binary searches per turn give the tokens to learn from.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import AddedToken, Tokenizer

from caudal.llm.texts import list_array
from caudal.llm.tokenizing import load_tokenizer, send_tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_PLAIN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """``text`` without any control string."""
    return _PLAIN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: Sequence[tuple[str, str]], learned: str = "assistant") -> tuple[str, np.ndarray]:
    """The formatted conversation, and the (start, stop) of the texts of the role to learn from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += (head, body, END)
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def chat_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file with the three marks added as special tokens."""
    tokenizer = load_tokenizer(path)
    tokenizer.add_special_tokens([AddedToken(m, special=True, normalized=False) for m in (TURN, TEXT, END)])
    return tokenizer


def mask_tokens(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in a span, for sorted offsets and sorted spans."""
    first = np.searchsorted(offsets[:, 1], spans[:, 0], "right")
    last = np.searchsorted(offsets[:, 0], spans[:, 1], "left")
    steps = np.zeros(len(offsets) + 1, np.int64)
    filled = spans[:, 1] > spans[:, 0]
    np.add.at(steps, first[filled], 1)
    np.add.at(steps, last[filled], -1)
    return np.cumsum(steps[:-1]) > 0


_tokenizers: dict[str, Tokenizer] = {}


def format_conversations(turns: DataFrame, path: str, learned: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, input_ids, offsets (start and stop of each token
    in ``formatted``, one after the other) and loss_mask.

    ``turns`` has conv_id, turn, role and text.  Turns go by number, null first; equal numbers go by
    role and text, and repeated rows are repeated turns.  A null role or text is empty; rows without
    conv_id form one conversation.  A conversation is one training example, hence one row.
    """
    name = send_tokenizer(turns.sparkSession, path)
    fields = ("formatted", "input_ids", "offsets", "loss_mask")

    @arrow_udf("struct<formatted:string,input_ids:array<int>,offsets:array<int>,loss_mask:array<boolean>>")
    def formatted(conversations: pa.Array) -> pa.Array:
        if name not in _tokenizers:
            _tokenizers[name] = chat_tokenizer(SparkFiles.get(name))
        texts, ids, offsets, masks = [], [], [], []
        for rows in conversations:
            text, spans = render([(t["role"], t["text"]) for t in rows.as_py()], learned)
            code = _tokenizers[name].encode(text, add_special_tokens=False)
            places = np.array(code.offsets, np.int32).reshape(-1, 2)
            texts.append(text)
            ids.append(np.array(code.ids, np.int32))
            offsets.append(places.ravel())
            masks.append(mask_tokens(places, spans))
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), list_array(ids, np.int32), list_array(offsets, np.int32),
             list_array(masks, np.bool_)], list(fields))

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", formatted.asNondeterministic()("turns").alias("chat"))
            .select("conv_id", *[f"chat.{f}" for f in fields]))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn of a formatted conversation."""
    turns = []
    for part in formatted.split(TURN)[1:]:
        role, text = part.removesuffix(END).split(TEXT)
        turns.append((unescape(role), unescape(text)))
    return turns


def read_learned(formatted: str, offsets: np.ndarray, mask: np.ndarray) -> str:
    """All text under the loss mask, unescaped turn by turn."""
    places = offsets.reshape(-1, 2)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return "".join(unescape(formatted[places[first, 0]:places[last - 1, 1]])
                   for first, last in edges.reshape(-1, 2))


def read_conversations(chats: DataFrame) -> DataFrame:
    """conv_id, turns (role and text), learned_text and formatted, read back from ``format_conversations``."""

    @arrow_udf("struct<turns:array<struct<role:string,text:string>>,learned_text:string>")
    def read(formatted: pa.Array, offsets: pa.Array, masks: pa.Array) -> pa.Array:
        rows = [{"turns": [{"role": r, "text": t} for r, t in read_turns(text.as_py())],
                 "learned_text": read_learned(text.as_py(), place.values.to_numpy(),
                                              mask.values.to_numpy(zero_copy_only=False))}
                for text, place, mask in zip(formatted, offsets, masks, strict=True)]
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array(rows, pa.struct([("turns", pa.list_(turn)), ("learned_text", pa.string())]))

    return (chats.select("conv_id", "formatted",
                         read.asNondeterministic()("formatted", "offsets", "loss_mask").alias("back"))
            .select("conv_id", "back.turns", "back.learned_text", "formatted"))


def conversation_digests(turns: DataFrame, path: str | None = None) -> DataFrame:
    """Lengths and digests of every conversation's turns and learned text, read back from its formatted
    output; ``path`` defaults to the byte-level vocabulary in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    back = read_conversations(format_conversations(turns, path))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.char_length("learned_text").cast("bigint").alias("loss_chars"),
                       F.sha2("learned_text", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("bigint").alias("formatted_chars"))
