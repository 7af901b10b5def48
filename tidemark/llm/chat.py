"""Chat conversations as training text with a loss mask.

A conversation is rendered whole and encoded once, with the text offsets of its
tokens.  The template's marks are split off before words are joined to tokens, so
no token holds both a mark and a text.  The places of the assistant's texts are
known from rendering; a binary search among the token offsets finds the tokens
that fall into each.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_by_value

VOCABULARY = "byte_bpe_50k.json"
#: A turn is <|role|>text</s>.
TURN = re.compile(r"<\|(.*?)\|>(.*?)</s>", re.DOTALL)
#: The template's own parts of it.  Escaped texts hold none.
MARKS = r"<\|[\s\S]*?\|>|</s>"
#: First characters of what the template, or a common one, gives a meaning.
CONTROL = re.compile(r"\\|<(?=/?s>|\|)|\|(?=>)|\[(?=/?INST\])")
ASSISTANT = "assistant"
#: Conversations encoded at once.
AT_ONCE = 32


def escape(text: str) -> str:
    """Break up control strings with a backslash; a backslash is doubled."""
    return CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text of (role, text) turns, and where the assistant's texts stand in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{escape(role)}|>", escape(text)
        if role == ASSISTANT:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</s>"]
        at += len(head) + len(body) + 4
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    return [(unescape(role), unescape(body)) for role, body in TURN.findall(text)]


def align(spans: list[tuple[int, int]], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which tokens fall into the spans."""
    mask = np.zeros(len(starts), bool)
    for a, b in spans:
        if a < b:
            mask[np.searchsorted(ends, a, "right"):np.searchsorted(starts, b, "left")] = True
    return mask


def tokenizer_from(vocabulary: str):
    """The tokenizer of a file, made to keep the template's marks apart from the texts."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Regex, Tokenizer, pre_tokenizers, processors
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    marks = pre_tokenizers.Split(Regex(MARKS), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([marks, tokenizer.pre_tokenizer])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # tokens cover white space too
    return tokenizer


def format_conversations(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(conv_id, text, input_ids, loss_mask)``: one row for each conversation.

    ``turns(conv_id, turn, role, text)`` are taken by turn, then role and text; null
    roles and texts are empty ones, and repeated rows are turns of their own.  A turn
    without a conv_id is a conversation of its own.  ``loss_mask`` tells for each token
    whether it is the assistant's text; the tokens it marks hold all of that text and
    nothing else.  ``vocabulary`` is a byte-level tokenizer file, by default one in the
    folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_from(vocabulary)
        for batch in batches:
            for i in range(0, len(batch), AT_ONCE):
                part = batch.slice(i, AT_ONCE)
                rendered = [render([(t["role"], t["text"]) for t in own]) for own in part.column("turns").to_pylist()]
                coded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                masks = [align(spans, *np.array(code.offsets, np.int64).reshape(-1, 2).T)
                         for (_, spans), code in zip(rendered, coded)]
                yield pa.record_batch({
                    "conv_id": part.column("conv_id"), "text": pa.array([text for text, _ in rendered], pa.string()),
                    "input_ids": pa.array([code.ids for code in coded], pa.list_(pa.int32())),
                    "loss_mask": pa.array(masks, pa.list_(pa.bool_()))})

    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    return turns.select("conv_id", alone.alias("alone"), "turn", text("role"), text("text")).groupBy("conv_id", "alone") \
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")).drop("alone") \
        .mapInArrow(scan, "conv_id long, text string, input_ids array<int>, loss_mask array<boolean>")


def summarize(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """What formatted conversations say when they are read back: turns, and the text of the tokens under the loss mask."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_from(vocabulary)
        for batch in batches:
            rows = []
            for text, ids, mask in zip(*(batch.column(c).to_pylist() for c in ("text", "input_ids", "loss_mask"))):
                turns = parse(text)
                whole = "".join(f"{role}\n{body}\n" for role, body in turns)
                loss = unescape(tokenizer.decode(list(compress(ids, mask)), skip_special_tokens=False))
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(text), len(mask), sum(mask)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_tokens", "loss_tokens"]
            if rows:
                yield pa.record_batch([batch.column("conv_id"), *map(pa.array, zip(*rows))], names=["conv_id", *names])

    return formatted.select("conv_id", "text", "input_ids", "loss_mask").mapInArrow(
        scan, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, n_tokens long, loss_tokens long")


ship_by_value(__name__)
