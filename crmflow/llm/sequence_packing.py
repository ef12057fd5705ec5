"""Packing tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut; everything else stays whole. Pieces are
dealt into blocks of a few thousand, and each block is packed in one task: a best-fit
start, then a local search that takes the emptiest sequence and moves its pieces into
gaps of others, or exchanges one or two of them for a smaller piece. Each step moves
tokens from an emptier to a fuller sequence, so the sum of squared fills rises until
sequences become empty. What still isn't full in any block is then packed once more,
across blocks.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.llm.common import materialize, texts_in_batches

CACHED_WORDS = 500_000
BLOCK_PIECES = 4096
# Sequences filled less than this are packed again across blocks.
FULL_ENOUGH = 0.995


# Where the tokenizer cuts lower-cased text of the characters in LATIN: short
# endings, runs of letters, single digits and runs of other signs.
LATIN = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
LATIN_PARTS = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")
WORDS = re.compile(r"[^ \t\r\n]+")


class WordTokenizer:
    """Ids of texts as little-endian 32-bit bytes, for a tokenizer that lower-cases
    text and never joins across white space or the cuts of LATIN_PARTS. Parts are
    cached: without capitals and punctuation, words repeat more often."""

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.cache: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        # Control strings such as <|endoftext|> are one token, so they stay in their word.
        if "<|" not in text and LATIN.fullmatch(text):
            return LATIN_PARTS.findall(text.lower())
        return WORDS.findall(text)

    def encode(self, text: str) -> bytes:
        parts = self.split(text)
        if len(self.cache) >= CACHED_WORDS:
            self.cache.clear()
        new = list(set(parts).difference(self.cache))
        coded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.cache.update((w, array("I", c.ids).tobytes()) for w, c in zip(new, coded))
        ids = b"".join(map(self.cache.__getitem__, parts))
        for word in new:
            if len(word) >= 64:
                del self.cache[word]
        return ids


def tokenized_pieces(docs: DataFrame, model: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, ids)``: each document's ids and
    ``end_id``, cut every ``capacity`` tokens. ``ids`` are unsigned 32-bit
    little-endian, null unless ``with_ids``."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(model)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokenizer.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            yield out.astype({"doc_id": "Int64"})

    return texts_in_batches(docs).mapInPandas(run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Each piece, longest first, goes where it leaves the smallest gap."""
    bins: list[list[int]] = []
    gaps: list[tuple[int, int]] = []  # (gap, bin), sorted
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(gaps, (lengths[i], -1))
        if at < len(gaps):
            gap, b = gaps.pop(at)
        else:
            gap, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        if gap > lengths[i]:
            insort(gaps, (gap - lengths[i], b))
    return bins


def _exchange(source: list[int], target: list[int], gap: int, lengths: list[int]) -> tuple[int, list[int], list[int]]:
    """The exchange that fills ``target``'s gap best: the gain in tokens, what
    leaves ``source`` and what comes back. One piece or two go over, for none or
    one that is smaller."""
    best: tuple[int, list[int], list[int]] = (0, [], [])
    sizes = sorted((lengths[i], i) for i in source)
    back = [(0, [])] + [(lengths[j], [j]) for j in target]
    for size, returned in back:
        room = size + gap
        at = bisect_left(sizes, (room + 1, -1)) - 1
        if at >= 0 and sizes[at][0] - size > best[0]:
            best = (sizes[at][0] - size, [sizes[at][1]], returned)
        low, high = 0, len(sizes) - 1  # the two sizes with the largest sum that fits
        while low < high:
            both = sizes[low][0] + sizes[high][0]
            if both > room:
                high -= 1
                continue
            if both - size > best[0]:
                best = (both - size, [sizes[low][1], sizes[high][1]], returned)
            low += 1
        if best[0] == gap:
            break
    return best


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` by sequence; none is longer than ``capacity``."""
    bins = _best_fit(lengths, capacity)
    fill = [sum(lengths[i] for i in b) for b in bins]
    under = {b for b in range(len(bins)) if fill[b] < capacity}
    while len(under) > 1:
        source = min(under, key=lambda b: (fill[b], b))
        moved = False
        for target in sorted(under - {source}, key=lambda b: (fill[b] - capacity, b)):
            gain, out, back = _exchange(bins[source], bins[target], capacity - fill[target], lengths)
            if gain:
                bins[source] = [i for i in bins[source] if i not in out] + back
                bins[target] = [i for i in bins[target] if i not in back] + out
                fill[source] -= gain
                fill[target] += gain
                moved = True
                if fill[target] == capacity:
                    under.discard(target)
                if not fill[source]:
                    break
        if not fill[source] or not moved:
            under.discard(source)  # empty, or nothing in it helps another sequence
    return [b for b in bins if b]


def _pack_blocks(pieces: DataFrame, capacity: int, first_id: int) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``fill`` to ``pieces``, block by block."""
    blocks = max(1, -(-pieces.count() // BLOCK_PIECES))

    def run(block: pd.DataFrame) -> pd.DataFrame:
        lengths = block["length"].tolist()
        where = np.zeros((len(lengths), 3), dtype="int64")
        base = first_id + (int(block["block"].iloc[0]) << 24)
        for number, members in enumerate(pack(lengths, capacity)):
            at = 0
            for i in members:
                where[i] = base + number, at, 0
                at += lengths[i]
            where[members, 2] = at
        out = block.drop(columns="block")
        out["sequence_id"], out["offset"], out["fill"] = where.T
        return out

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, fill long"
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
    return dealt.groupBy("block").applyInPandas(run, schema)


def pack_documents(docs: DataFrame, model: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for
    ``docs(doc_id, text)``: where each piece of each document lies.

    ``model`` is the JSON of a tokenizer. Every document ends with ``end_id``, so a
    null or empty text takes one token. Repeated rows and null ids are packed like
    any other; further columns are ignored; an empty table gives no rows.
    """
    pieces = materialize(tokenized_pieces(docs, model, capacity, end_id).drop("ids"), "pieces")
    # Names of sequences: full pieces count up from 1 << 62, second-pass ones from 1 << 61.
    full = pieces.where(F.col("length") == capacity).select(
        "*", (F.lit(1 << 62) + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    first = materialize(_pack_blocks(pieces.where(F.col("length") < capacity), capacity, 0), "packed")
    done = F.col("fill") >= int(FULL_ENOUGH * capacity)
    again = _pack_blocks(first.where(~done).drop("sequence_id", "offset", "fill"), capacity, 1 << 61)
    return full.unionByName(first.where(done).drop("fill")).unionByName(again.drop("fill"))
