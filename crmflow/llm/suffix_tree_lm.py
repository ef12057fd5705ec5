"""Language-model scores from a probabilistic suffix tree.

The model predicts a text byte by byte, as its lower-cased words with single spaces
and an end sign. A state is a context of up to six bytes. A longer context is retained
only if it occurs more than once and its next-byte distribution diverges from that of
the context without its first byte. Each distribution is smoothed towards the shorter
context's, down to the uniform one, so every text has a probability. A byte is scored
by the longest retained suffix of what precedes it.

The tree grows with the corpus and is never in one place. Contexts that end in the same
three bytes form one part of it, a few rows of a table, and what a part scores is sent
to it. Only contexts of up to two bytes, and the scores of the most common grams, which
save most of that way, go to every task.

Beside it stands a unigram model over words with add-one smoothing, as a base to compare with.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.llm.common import materialize, texts_in_batches

DEPTH = 6
END = b"\n"
SEGMENT = 2_000_000
# Contexts of up to this many bytes are shared by all parts of the tree.
BASE_DEPTH = 2
BASE_PART = -1
# Training bytes for each part of the tree, so the number of parts grows with the corpus.
PART_BYTES = 500_000
MOST_PARTS = 1 << 24
# Occurrences from which a context can tell anything about what follows it.
MIN_COUNT = 2
# Log-likelihood gain in nats that a longer context must bring over all its uses.
MIN_GAIN = 12.0
# So many of the most common grams are scored where the text is.
COMMON_GRAMS = 1 << 21
# Words above this share of all tokens, at most 1 / COMMON_SHARE, go to every task.
COMMON_SHARE = 1e-6


def text_words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return text.encode().lower().split()


def _grams(data: np.ndarray) -> np.ndarray:
    """For each byte from ``DEPTH`` on: the byte and the ``DEPTH`` before it, packed
    into an integer with the byte itself lowest."""
    n = len(data) - DEPTH
    out = np.zeros(n, dtype=np.int64)
    for back in range(DEPTH + 1):
        out |= data[DEPTH - back : DEPTH - back + n].astype(np.int64) << (8 * back)
    return out


def _segments(words: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grams of the texts and the index of each gram's text, in bounded parts."""
    grams, owners, held = [], [], 0
    for i, text in enumerate(words):
        data = np.frombuffer(END * DEPTH + b" ".join(text) + END, dtype=np.uint8)
        for at in range(0, len(data) - DEPTH, SEGMENT):
            grams.append(_grams(data[at : at + SEGMENT + DEPTH]))
            owners.append(np.full(len(grams[-1]), i))
            held += len(grams[-1])
            if held >= SEGMENT:
                yield np.concatenate(grams), np.concatenate(owners)
                grams, owners, held = [], [], 0
    if grams:
        yield np.concatenate(grams), np.concatenate(owners)


def _add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(n, first)


def _low_bytes(keys: np.ndarray, n: int) -> np.ndarray:
    return keys & ((1 << 8 * n) - 1)


def _pack(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes together, then their second bytes and so
    on, since neighbours share most of them and then compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes, dtype: type = np.int64) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view(dtype).ravel()


def _by_part(grams: np.ndarray, values: np.ndarray, parts: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Packed grams and their values for each of the tree's ``parts``."""
    suffix = _low_bytes(grams >> 8, BASE_DEPTH + 1).astype(np.uint32)
    part = (suffix * np.uint32(2654435761)).astype(np.int64) * parts >> 32
    order = np.argsort(part, kind="stable")
    part, grams, values = part[order], grams[order], values[order]
    start = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
    for a, b in zip(start, [*start[1:], len(part)]):
        yield int(part[a]), _pack(grams[a:b]), _pack(values[a:b])


def count_corpus(docs: DataFrame, tree_parts: int) -> tuple[DataFrame, DataFrame]:
    """``(part, grams, counts)`` and ``(word, n)`` over all texts of ``docs``; the end
    of a text counts as the word END. Grams and counts are packed, and a gram may be in
    several rows of its part. Those of ``BASE_PART`` have only the bytes of short contexts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        base: list[tuple[np.ndarray, np.ndarray]] = []
        seen: Counter[bytes] = Counter()

        def flush() -> Iterator[pd.DataFrame]:
            if parts:
                keys, n = _add_up(parts)
                yield pd.DataFrame(_by_part(keys, n, tree_parts), columns=["part", "grams", "counts"]).assign(word=None, n=0)
                base[:] = [_add_up([*base, (_low_bytes(keys, BASE_DEPTH + 1), n)])]
                parts.clear()
            if seen:
                yield pd.DataFrame({"part": 0, "grams": None, "counts": None, "word": list(seen), "n": list(seen.values())})
                seen.clear()

        for batch in batches:
            words = [text_words(t) for t in batch["text"]]
            for text in words:
                seen.update(text)
            seen[END] += len(words)
            for grams, _ in _segments(words):
                parts.append(np.unique(grams, return_counts=True))
            if len(parts) > 1:
                parts[:] = [_add_up(parts)]
            if len(seen) > 1_000_000 or parts and len(parts[0][0]) > SEGMENT:
                yield from flush()
        yield from flush()
        for keys, n in base:
            yield pd.DataFrame({"part": [BASE_PART], "grams": [_pack(keys)], "counts": [_pack(n)], "word": None, "n": 0})

    counted = materialize(texts_in_batches(docs).mapInPandas(run, "part int, grams binary, counts binary, word binary, n long"), "counts")
    words = counted.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where("grams IS NOT NULL").select("part", "grams", "counts"), materialize(words, "vocabulary")


Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _level(pair: np.ndarray, n: np.ndarray) -> Level:
    """A level of the tree from sorted ``context << 8 | byte`` and their counts."""
    context, start = np.unique(pair >> 8, return_index=True)
    total = np.add.reduceat(n, start) if len(start) else n[:0]
    return context, total, np.diff(np.r_[start, len(pair)]), pair, n


def _counted_levels(keys: np.ndarray, n: np.ndarray, lengths: range) -> list[Level]:
    """Contexts of these lengths that occur often enough, from counted grams."""
    levels = []
    for k in lengths:
        pair, times = _add_up([(_low_bytes(keys, k + 1), n)]) if len(keys) else (keys, n)
        _, total, kinds, _, _ = _level(pair, times)
        often = np.repeat(total >= MIN_COUNT, kinds)
        levels.append(_level(pair[often], times[often]))
    return levels


class SuffixTree:
    """Retained contexts by length, each level as sorted arrays.

    ``levels[k]`` holds the contexts of ``k`` bytes, how often each occurs, how many
    different bytes follow it, and the counts of these by ``context << 8 | byte``.
    """

    def __init__(self, levels: list[Level]):
        self.levels = levels

    def prune(self) -> SuffixTree:
        """Drop contexts of a part that tell too little beyond their suffix, longest
        first; the suffixes of retained contexts stay."""
        needed = np.array([], dtype=np.int64)
        for k in range(DEPTH, BASE_DEPTH, -1):
            context, total, kinds, pair, n = self.levels[k]
            if len(context):
                owner = np.repeat(np.arange(len(context)), kinds)
                suffix = _low_bytes(pair >> 8, k - 1)
                up_context, up_total, _, up_pair, up_n = self.levels[k - 1]
                up = up_n[np.searchsorted(up_pair, suffix << 8 | pair & 255)] / up_total[np.searchsorted(up_context, suffix)]
                gain = np.bincount(owner, n * np.log(n / total[owner] / up), len(context))
                keep = (gain >= MIN_GAIN) | np.isin(context, needed)
                rows = keep[owner]
                self.levels[k] = context[keep], total[keep], kinds[keep], pair[rows], n[rows]
            needed = np.unique(_low_bytes(self.levels[k][0], k - 1))
        return self

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte after the others."""
        p = np.full(len(grams), 1 / 256)
        for k, (context, total, kinds, pair, n) in enumerate(self.levels):
            if not len(context):
                break
            key = _low_bytes(grams, k + 1)
            at = np.searchsorted(context, key >> 8)
            at[at == len(context)] = 0
            known = context[at] == key >> 8
            place = np.searchsorted(pair, key)
            place[place == len(pair)] = 0
            seen = np.where(pair[place] == key, n[place], 0)
            p = np.where(known, (seen + kinds[at] * p) / (total[at] + kinds[at]), p)
        return np.log10(p)


class CommonScores:
    """Scores of common grams, most frequent first, in tables with one gram for each
    slot. A gram whose slot is taken goes to the next table, and after the last it
    isn't known."""

    SLOT_BITS = (21, 20)

    def __init__(self) -> None:
        self.tables = [(np.full(1 << bits, -1, dtype=np.int64), np.zeros(1 << bits, dtype=np.float32)) for bits in self.SLOT_BITS]

    def add(self, grams: np.ndarray, scores: np.ndarray) -> None:
        for bits, (held, known) in zip(self.SLOT_BITS, self.tables):
            slots, first = np.unique(self._slots(grams, bits), return_index=True)
            free = held[slots] == -1
            slots, first = slots[free], first[free]
            held[slots], known[slots] = grams[first], scores[first]
            grams, scores = np.delete(grams, first), np.delete(scores, first)

    @staticmethod
    def _slots(grams: np.ndarray, bits: int) -> np.ndarray:
        # Other factors for other sizes, so that grams that meet in one table part in the next.
        mixed = grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * bits)
        mixed ^= mixed >> np.uint64(32)
        return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)).view(np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each gram, 0 if it isn't known, and the places of those."""
        out, left = np.zeros(len(grams)), np.arange(len(grams))
        for bits, (held, scores) in zip(self.SLOT_BITS, self.tables):
            sought = grams[left]
            slots = self._slots(sought, bits)
            known = held[slots] == sought
            out[left[known]] = scores[slots[known]]
            left = left[~known]
        return out, left


def grow_tree(counted: DataFrame, tree_parts: int) -> tuple[DataFrame, list[Level], CommonScores]:
    """The tree of the counted ``(part, grams, counts)``: a table ``(part, k, pairs,
    counts)`` with a row for each level of a part, the levels that all parts share, and
    the scores of common grams."""
    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for grams, counts in zip(batch["grams"], batch["counts"]):
                yield pd.DataFrame({"gram": _unpack(grams), "n": _unpack(counts)})

    short = counted.where(F.col("part") == BASE_PART).select("grams", "counts").mapInPandas(single, "gram long, n long")
    table = short.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    keys, n = table["gram"].to_numpy().astype(np.int64), table["n"].to_numpy().astype(np.int64)
    base = _counted_levels(keys, n, range(BASE_DEPTH + 1))
    # Parts hold unequally many common grams, so each names more than its share.
    most = max(1024, 8 * COMMON_GRAMS // tree_parts)
    shared = counted.sparkSession.sparkContext.broadcast(base)

    def grow(part: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        keys, n = _add_up(held)
        tree = SuffixTree([*shared.value, *_counted_levels(keys, n, range(BASE_DEPTH + 1, DEPTH + 1))]).prune()
        out = [(part, k, None, len(tree.levels[k][3]), *map(_pack, tree.levels[k][3:])) for k in range(BASE_DEPTH + 1, DEPTH + 1)]
        often = np.argsort(-n, kind="stable")[:most]
        keys, rank = keys[often], (4 * np.log2(n[often])).astype(int)
        scores = tree.log10(keys)
        out += [(part, None, r, (rank == r).sum(), _pack(keys[rank == r]), _pack(scores[rank == r])) for r in np.unique(rank)]
        return pd.DataFrame(out, columns=["part", "k", "rank", "size", "pairs", "counts"]).astype({"k": "Int32", "rank": "Int32"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held, waiting = None, [], 0
        for batch in batches:
            for at, grams, counts in zip(batch["part"], batch["grams"], batch["counts"]):
                if held and at != part:
                    yield grow(part, held)
                    held, waiting = [], 0
                part = at
                held.append((_unpack(grams), _unpack(counts)))
                waiting += len(held[-1][0])
                if waiting > max(SEGMENT, len(held[0][0])):
                    held, waiting = [_add_up(held)], 0
        if held:
            yield grow(part, held)

    dealt = counted.where(F.col("part") != BASE_PART).repartition("part").sortWithinPartitions("part")
    grown = materialize(dealt.mapInPandas(run, "part int, k int, rank int, size long, pairs binary, counts binary"), "suffix-tree")
    # Candidates have a rank that rises with their count, and their scores instead of counts.
    candidates = grown.where("rank IS NOT NULL")
    sizes = candidates.groupBy("rank").agg(F.sum("size").alias("size")).toPandas().sort_values("rank", ascending=False)
    taken = sizes["rank"][sizes["size"].cumsum() <= COMMON_GRAMS].tolist()
    table = candidates.where(F.col("rank").isin(taken)).select("rank", "pairs", "counts").toArrow()
    ranks, common = table["rank"].to_numpy(), CommonScores()
    for rank in taken:  # the most frequent first
        rows = np.flatnonzero(ranks == rank)
        common.add(*(np.concatenate([_unpack(table[c][int(i)].as_py(), kind) for i in rows]) for c, kind in (("pairs", np.int64), ("counts", np.float64))))
    return grown.where("k IS NOT NULL").select("part", "k", "pairs", "counts"), base, common


def _score_rare(rare: DataFrame, tree: DataFrame, base: list[Level]) -> DataFrame:
    """``(row, score)`` from ``(chunk, part, grams, owners)``: each gram is scored by its
    part of the tree, and the scores are added up for each owner, a row of one chunk."""
    shared = rare.sparkSession.sparkContext.broadcast(base)
    both = tree.select("part", "k", F.lit(None).cast("long").alias("chunk"), "pairs", "counts").unionByName(
        rare.select("part", F.lit(DEPTH + 1).alias("k"), "chunk", F.col("grams").alias("pairs"), F.col("owners").alias("counts"))
    )

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, model = None, SuffixTree(shared.value)
        for batch in batches:
            out = []
            for at, k, chunk, keys, values in zip(*(batch[c] for c in ("part", "k", "chunk", "pairs", "counts"))):
                if at != part:
                    part, model = at, SuffixTree([*shared.value])
                if k <= DEPTH:
                    model.levels.append(_level(_unpack(keys), _unpack(values)))
                else:
                    out.append((int(chunk), values, _pack(model.log10(_unpack(keys)))))
            yield pd.DataFrame(out, columns=["chunk", "owners", "scores"]).astype({"chunk": "int64"})

    def add(chunk: pd.DataFrame) -> pd.DataFrame:
        rows, place = np.unique(np.concatenate([_unpack(o) for o in chunk["owners"]]), return_inverse=True)
        return pd.DataFrame({"row": rows, "score": np.bincount(place, np.concatenate([_unpack(s, np.float64) for s in chunk["scores"]]))})

    # A part's levels come first, the shortest contexts leading, then all that it has to score.
    scored = both.repartition("part").sortWithinPartitions("part", "k").mapInPandas(score, "chunk long, owners binary, scores binary")
    return scored.groupBy("chunk").applyInPandas(add, "row long, score double")


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for each row
    of ``docs(doc_id, text)``, learned from all texts of ``training``.

    Tokens are words and one end for each text. ``n_known`` counts tokens seen in
    training, ``base_score`` is the word model's log10 probability, ``score`` the
    suffix tree's. A null text is empty: only its end is scored. Repeated rows
    are scored each; a null id is kept; further columns are ignored; without
    training texts all bytes are equally likely; an empty ``docs`` gives no rows.
    """
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tree_parts = min(max(size // PART_BYTES, 64), MOST_PARTS)
    counted, vocabulary = count_corpus(training, tree_parts)
    tree, base_levels, common_grams = grow_tree(counted, tree_parts)
    stats = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    tokens, norm = stats["tokens"], math.log10(stats["tokens"] + stats["words"] + 1)
    is_common = F.col("n") > COMMON_SHARE * tokens
    common = {bytes(r["word"]): math.log10(r["n"] + 1) for r in vocabulary.where(is_common).collect()}
    shared = docs.sparkSession.sparkContext.broadcast((common_grams, common))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common_grams, common = shared.value
        rare_grams: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pd.DataFrame]:
            if rare_grams:
                grams, owners = map(np.concatenate, zip(*rare_grams))
                # Rows of one task are in no other chunk, and its chunks start at different rows.
                found = pd.DataFrame(_by_part(grams, owners, tree_parts), columns=["part", "grams", "owners"])
                yield found.assign(row=owners[0]).reindex(columns=columns).astype(kinds)
                rare_grams.clear()

        for batch in batches:
            words = [text_words(t) for t in batch["text"]]
            score = np.zeros(len(words))
            for grams, owner in _segments(words):
                scores, unknown = common_grams.find(grams)
                score += np.bincount(owner, scores, len(words))
                if len(unknown):
                    rare_grams.append((grams[unknown], batch["row"].to_numpy(np.int64)[owner[unknown]]))
            out: list[tuple] = []
            for row, doc_id, text, s in zip(batch["row"], batch["doc_id"], words, score):
                base, known = common.get(END, 0.0), int(END in common)
                rare: list[bytes] = [] if known else [END]
                for word in text:
                    c = common.get(word)
                    if c is None:
                        rare.append(word)
                    else:
                        base += c
                        known += 1
                # The document's own row: its key has a space, so no word equals it.
                out.append((row, b" %d" % row, 0, doc_id, len(text) + 1, known, base, s))
                out += [(row, word, n, None, None, 0, 0.0, None) for word, n in Counter(rare).items()]
            yield pd.DataFrame(out, columns=columns[:8]).reindex(columns=columns).astype(kinds)
            if sum(len(g) for g, _ in rare_grams) >= SEGMENT:
                yield from flush()
        yield from flush()

    columns = ["row", "word", "times", "doc_id", "n_tokens", "n_known", "base", "score", "part", "grams", "owners"]
    kinds = {c: "Int64" for c in ("times", "doc_id", "n_tokens", "n_known", "part")} | {c: object for c in ("word", "grams", "owners")}
    schema = (
        "row long, word binary, times long, doc_id long, n_tokens long, n_known long, base double, score double, "
        "part long, grams binary, owners binary"
    )
    parts = materialize(texts_in_batches(docs, F.monotonically_increasing_id().alias("row")).mapInPandas(run, schema), "document-parts")
    found = parts.where("part IS NULL").drop("part", "grams", "owners").join(vocabulary.where(~is_common), "word", "left")
    n = F.coalesce("n", F.lit(0))
    rare = parts.where("part IS NOT NULL").select(F.col("row").alias("chunk"), F.col("part").cast("int").alias("part"), "grams", "owners")
    scored = found.select(
        "row", "doc_id", "n_tokens", (F.col("n_known") + F.when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
        (F.col("base") + F.col("times") * F.log10(n + 1)).alias("base"), "score",
    ).unionByName(_score_rare(rare, tree, base_levels), allowMissingColumns=True)
    summed = scored.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.sum("base").alias("base"), F.sum("score").alias("score"),
    )
    return summed.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(norm)).alias("base_score"), "score",
    )
