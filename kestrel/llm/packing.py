"""Packing tokenised documents into training sequences of even cost.

Documents are taken longest first and given to the sequence of least estimated cost that
still has room; a document that fills the sequence is cut and goes on in the next one. The
cost of a piece is linear in its tokens plus the square that attention within it takes.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
SEQUENCES_PER_PARTITION = 1 << 36
SPECIAL = {"<|endoftext|>": 50256}


@functools.cache
def byte_pair_encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a rank file (a token in base64 and its id per line), once per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@functools.cache
def whole_text_tokenizer(path: str) -> Tokenizer:
    """The same tokenizer from the JSON file beside a rank file: slower, but without limits on texts."""
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def token_ids(text: str, ranks_path: str) -> list[int]:
    try:
        return byte_pair_encoder(ranks_path).encode(text, allowed_special="all")
    except ValueError:  # a run of several hundred thousand spaces or line breaks
        return whole_text_tokenizer(ranks_path).encode(text, add_special_tokens=False).ids


def assign(lengths: np.ndarray, capacity: int, linear: float = 1.0,
           quadratic: float = 1 / 256) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths; returns (document, start, length, sequence, offset).

    As few sequences are opened as can hold all tokens, so together they have less than one
    sequence of padding.
    """
    sequences = [(0.0, s) for s in range(-(-int(lengths.sum()) // capacity))]
    used = [0] * len(sequences)
    pieces = []
    for doc in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[doc])
        while left:
            cost, sequence = heapq.heappop(sequences)
            take = min(left, capacity - used[sequence])
            pieces.append((doc, start, take, sequence, used[sequence]))
            used[sequence] += take
            start, left = start + take, left - take
            if used[sequence] < capacity:
                heapq.heappush(sequences, (cost + linear * take + quadratic * take * take, sequence))
    return pieces


def pack_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, end_token: int = 0, group_tokens: int = 4_000_000) -> DataFrame:
    """Cut and place every document's tokens into sequences of at most ``capacity``.

    Each row is one piece: the document, ``start`` (its tokens before the piece), ``length``,
    ``ids`` (the tokens as little-endian unsigned 32-bit numbers), ``doc_tokens`` (with the end
    token that follows every document), ``sequence_id`` and ``offset`` in the sequence. Pieces
    of a sequence follow each other without gaps.

    Every partition packs its own documents, in groups of about ``group_tokens`` so that memory
    stays bounded; nothing is shuffled, and each group wastes less than one sequence. A null
    or empty text is one end token; repeated rows are packed as often as they occur.
    """
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {PIECES}"

    def pack_group(keys: list, tokens: list[np.ndarray], first: int) -> tuple[pd.DataFrame, int]:
        lengths = np.array([len(x) for x in tokens], dtype=np.int64)
        rows = [(keys[doc], start, length, tokens[doc][start:start + length].tobytes(),
                 len(tokens[doc]), first + sequence, offset)
                for doc, start, length, sequence, offset in assign(lengths, capacity)]
        frame = pd.DataFrame(rows, columns=[id_col, "start", "length", "ids", "doc_tokens",
                                            "sequence_id", "offset"])
        return frame, first + -(-int(lengths.sum()) // capacity)

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        keys, tokens, held = [], [], 0
        for batch in batches:
            for key, text in zip(batch[id_col].astype(object), batch[text_col]):
                ids = np.array([*token_ids(text or "", ranks_path), end_token], dtype="<u4")
                keys.append(None if pd.isna(key) else key)
                tokens.append(ids)
                held += len(ids)
                if held >= group_tokens:
                    frame, first = pack_group(keys, tokens, first)
                    yield frame
                    keys, tokens, held = [], [], 0
        if keys:
            yield pack_group(keys, tokens, first)[0]

    return docs.select(id_col, text_col).mapInPandas(pack_partition, schema)
