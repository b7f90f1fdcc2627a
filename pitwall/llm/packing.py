"""Packing tokenised documents into training sequences of a fixed length.

Best-two-fit: a sequence is filled greedily with the longest piece that still fits. If room is
left, its smallest piece gives way to two unpacked pieces that together fill the larger gap
more tightly. Only lengths matter, so a shard is packed from counts per length.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitwall.llm.common import documents_of
from pitwall.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
SHARD_PIECES = 200_000
TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level BPE parts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_bpe(definition: str) -> tiktoken.Encoding:
    """An encoder for the byte-level BPE in a tokenizer's JSON definition.

    It gives the same ids as the ``tokenizers`` library does for that file, four times as fast.
    """
    spec = json.loads(definition)
    special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
    symbols = _byte_symbols()
    ranks = {bytes(symbols[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def full_tokenizer(definition: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(definition)


def token_ids(text: str, definition: str) -> np.ndarray:
    """The ids of a text; the name of an added token in it is that token."""
    try:
        return byte_bpe(definition).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # the fast encoder gives up on very long runs of white space
        return np.array(full_tokenizer(definition).encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS,
                 stretch: Column | None = None) -> DataFrame:
    """``(doc_id, piece, start, length, ids, stretch)``: the tokens of every text in pieces of ``limit`` at most.

    A document is its ids and an end id. Only longer ones are cut; then all pieces but the
    first have full length. ``ids`` holds unsigned little-endian 32-bit integers. A null text
    is empty and gives the end id alone. ``stretch`` is that of the document, 0 by default. ``tokenizer`` is a path that the driver can read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = []
                some = batch.iloc[first:first + 256]
                for doc_id, text, part in zip(some["doc_id"].array, some["text"], some["stretch"]):
                    ids = np.append(token_ids(text or "", definition), END_ID)
                    ids = ids.astype("<u4")
                    ends = range(len(ids) % limit or limit, len(ids) + 1, limit)
                    for piece, end in enumerate(ends):
                        start = max(0, end - limit) if piece else 0
                        rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes(), part))
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "stretch"])
                yield out.astype({"doc_id": "Int64"})

    number = F.lit(0) if stretch is None else stretch
    return docs.select(F.col("doc_id").cast("long"), "text", number.cast("long").alias("stretch")).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary, stretch long")


def fill_sequences(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, given their lengths (1 to ``limit``)."""
    counts = np.bincount(lengths, minlength=limit + 1).tolist()
    free = sum(1 << length for length, n in enumerate(counts) if n)  # bit l: a piece of length l is left

    def longest(room: int) -> int:
        return (free & ((2 << room) - 1)).bit_length() - 1

    def take(length: int) -> None:
        nonlocal free
        counts[length] -= 1
        if not counts[length]:
            free ^= 1 << length

    placed: list[tuple[int, int, int]] = []
    sequence = 0
    while free:
        chosen, gap = [], limit
        while gap and (length := longest(gap)) > 0:
            take(length)
            chosen.append(length)
            gap -= length
        if gap and free:
            room = gap + chosen[-1]
            best = chosen[-1], 0, 0
            a = longest(room - 1)
            while 2 * a >= room - 1 and a > 0 and best[0] < room:
                b = longest(room - a)
                if b == a and counts[a] < 2:
                    b = longest(a - 1)
                if b > 0:
                    best = max(best, (a + b, a, b))
                a = longest(a - 1)
            if best[1]:
                back = chosen.pop()
                counts[back] += 1
                free |= 1 << back
                for length in best[1:]:
                    take(length)
                    chosen.append(length)
        offset = 0
        for length in chosen:
            placed.append((length, sequence, offset))
            offset += length
        sequence += 1
    out = np.array(placed, np.int64).reshape(-1, 3)
    out = out[np.argsort(out[:, 0], kind="stable")]
    rows = np.argsort(lengths, kind="stable")
    sequences, offsets = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
    sequences[rows], offsets[rows] = out[:, 1], out[:, 2]
    return sequences, offsets


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS, stretch: str | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each piece in a sequence.

    Pieces are dealt evenly to shards of about ``SHARD_PIECES``, each packed by itself. That
    costs a partly filled sequence per shard. If ``stretch`` names a column of whole numbers, rows with
    the same number are a shard instead, and sequences are numbered in the order of the shards. In a shard, the
    sequences are in random order, not sorted by the lengths in them. Needs ``length`` from 1 to
    ``limit``; columns named ``sequence_id`` and ``offset`` are replaced, all others are kept.
    """
    pieces = pieces.drop("sequence_id", "offset")
    shard = "shard"
    while shard in map(str.lower, pieces.columns):
        shard += "_"
    if stretch is None:
        pieces = materialize(pieces)
        shards = max(1, -(-pieces.count() // SHARD_PIECES))
        # Row numbers of stored partitions are the same on every read, so a lost task can be redone.
        dealt = pieces.withColumn(shard, F.monotonically_increasing_id() % shards)
    else:
        dealt = pieces.withColumn(shard, F.col(stretch).cast("long"))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        sequences, offsets = fill_sequences(rows["length"].to_numpy(), limit)
        number = int(rows[shard].iloc[0])
        order = np.random.default_rng(number).permutation(sequences.max() + 1)
        return rows.drop(columns=shard).assign(sequence_id=(number << 24) + order[sequences], offset=offsets)

    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return dealt.groupBy(shard).applyInPandas(fill, StructType(pieces.schema.fields + added))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, stretch: Column | None = None) -> DataFrame:
    """Packed pieces of all documents, each with a checksum in place of its ids.

    ``tokenizer`` defaults to the byte-level BPE in the folder that ``TOKENIZER_DIR`` names.
    With ``stretch``, only documents of the same stretch share sequences, which follow the stretches' order.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(docs, path, stretch=stretch).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, stretch=None if stretch is None else "stretch").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(documents_of(spark, folder))
