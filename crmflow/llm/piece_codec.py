"""SentencePiece encoding and decoding with a table of each prefix's last token.

A BPE model of the SentencePiece kind joins any two neighbours whose union is in
the vocabulary, best score first. Its result can be found without replaying the
merges: a sequence of tokens is the encoding of its text exactly if every two
neighbours are compatible, that is, encode to themselves. So each prefix of a text has a
unique last token: of the tokens that end there (found by an Aho-Corasick
automaton), the one compatible with the last token of the prefix before it. The
table of last tokens is filled from left to right and the ids are read off it
backwards, in time linear in the text.

Texts are encoded word by word where no token spans two words, and results of
words are kept in a bounded cache.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from crmflow.llm.common import texts_in_batches

SPACE_MARK = "▁"
CACHED_WORDS = 400_000
CACHED_CHARS = 48
CACHED_PAIRS = 1_000_000


class PieceCodec:
    """Encoder and decoder for the serialized BPE model ``model``."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = pieces.normalize
        size = pieces.get_piece_size()
        self.pieces = [pieces.id_to_piece(i) for i in range(size)]
        # Byte tokens are written <0x00> to <0xFF>.
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in range(size) if pieces.is_byte(i)}
        self.unknown = pieces.unk_id()
        special = {i for i in range(size) if pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.scores = {p: pieces.get_score(i) for p, i in self.ids.items()}
        self.plain = {i: p.replace(SPACE_MARK, " ").encode() for p, i in self.ids.items()}
        self.plain |= {i: bytes([b]) for b, i in self.bytes.items()}
        self.control = {i for i in special if pieces.is_control(i)}
        self.lengths = [len(p) for p in self.pieces]
        self.chars = {p for p in self.ids if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for p, i in self.ids.items():
            self.automaton.add_word(p, (i, len(p)))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[str, float]] | None] = {}
        self.cache: dict[str, tuple[list[int], str, bytes]] = {}
        # Words are encoded apart only if no token has a space after another character or spans a line end.
        apart = not any(SPACE_MARK in p.lstrip(SPACE_MARK) or "\n" in p for p in self.ids)
        self.words = re.compile(rf"{SPACE_MARK}*[^{SPACE_MARK}\n]+|\n|{SPACE_MARK}+" if apart else r"(?s).+")

    def _merge(self, text: str) -> tuple[list[str], list[tuple[str, str]]]:
        """Replay the merges of a short text, best score first, then leftmost.
        Returns the tokens left and the pairs joined, in order."""
        parts, joined = list(text), []
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts, joined
            joined.append((parts[at], parts[at + 1]))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _edge(self, token: int, side: int) -> list[tuple[str, float]] | None:
        """The pieces at the left (0) or right (1) end of a token while it is
        merged, each with the score of the merge that ends it; None if the token
        doesn't encode to itself."""
        key = (side, token)
        if key not in self.edges:
            text = self.pieces[token]
            parts, joined = self._merge(text)
            edge = None
            if parts == [text]:
                splits = {a + b: (a, b) for a, b in joined}
                edge, piece = [(text, -math.inf)], text
                while piece in splits:
                    edge.append((splits[piece][side], self.scores[piece]))
                    piece = splits[piece][side]
                edge.reverse()
            self.edges[key] = edge
        return self.edges[key]

    def _fits(self, left: int, right: int) -> bool:
        """True if the two tokens, side by side, encode to themselves: at no time
        do the pieces that meet between them join before they merge inwards."""
        if len(self.compatible) >= CACHED_PAIRS:
            self.compatible.clear()
        fits = self.compatible[left, right] = self._meet(self._edge(left, 1), self._edge(right, 0))
        return fits

    def _meet(self, left: list[tuple[str, float]] | None, right: list[tuple[str, float]] | None) -> bool:
        if left is None or right is None:
            return False
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            score = self.scores.get(a + b)
            if score is not None and score > a_ends and score >= b_ends:
                return False
            if i == len(left) - 1 and j == len(right) - 1:
                return True
            if a_ends >= b_ends:
                i += 1
            else:
                j += 1

    def _encode_known(self, text: str) -> list[int]:
        """Encode a text all of whose characters are tokens."""
        last = [0] * len(text)  # for each prefix, its last token
        known, done = self.compatible.get, -1
        for end, (token, length) in self.automaton.iter(text):
            if end == done:
                continue
            start = end - length
            if start < 0:
                fits = self._edge(token, 0)
            else:
                fits = known((last[start], token))
                if fits is None:
                    fits = self._fits(last[start], token)
            if fits:
                last[end] = token
                done = end
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(last[end])
            end -= self.lengths[last[end]]
        ids.reverse()
        return ids

    def _encode_word(self, word: str) -> list[int]:
        """Encode normalized text; characters outside the vocabulary become bytes."""
        if self.chars.issuperset(word):
            return self._encode_known(word)
        ids: list[int] = []
        begin = 0
        for i, char in enumerate(word):
            if char not in self.chars:
                if begin < i:
                    ids += self._encode_known(word[begin:i])
                ids += [self.bytes.get(b, self.unknown) for b in char.encode()] if self.bytes else [self.unknown]
                begin = i + 1
        if begin < len(word):
            ids += self._encode_known(word[begin:])
        return ids

    def _word(self, word: str) -> tuple[list[int], str, bytes]:
        ids = self._encode_word(word)
        found = ids, ",".join(map(str, ids)), self._raw(ids)
        if len(word) <= CACHED_CHARS:
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            self.cache[word] = found
        return found

    def encode_words(self, text: str) -> list[tuple[list[int], str, bytes]]:
        """For each word of ``text``: its ids, these as decimal text, and the bytes
        that they decode to."""
        if not text:
            return []
        words = self.words.findall(self.normalize(text))
        return [found or self._word(word) for word, found in zip(words, map(self.cache.get, words))]

    def encode(self, text: str) -> list[int]:
        return [i for ids, _, _ in self.encode_words(text) for i in ids]

    def _raw(self, ids: list[int]) -> bytes:
        return b"".join([self.plain.get(i, b"") for i in ids])

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: the space put before the first word is dropped, and
        each byte that isn't valid UTF-8 becomes U+FFFD."""
        return self.text_of(ids, self._raw(ids))

    def text_of(self, start: list[int], raw: bytes) -> str:
        """The text of decoded bytes whose first ids are ``start``."""
        first = next((i for i in start if i not in self.control), self.unknown)
        return _utf8(raw[1:] if self.pieces[first].startswith(SPACE_MARK) else raw)


def _utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        out = []
        while raw:
            try:
                out.append(raw.decode())
                break
            except UnicodeDecodeError as e:
                out += [raw[: e.start].decode(), "�"]
                raw = raw[e.start + 1 :]
        return "".join(out)


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, ids, decoded)`` for each row of ``docs(doc_id, text)``.

    ``ids`` has no begin or end ids and ``decoded`` is their text. A null text is
    empty and has no ids. Repeated rows and null ids give a row each; further
    columns are ignored; an empty table gives no rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(model)
        for batch in batches:
            ids = [codec.encode(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return texts_in_batches(docs).mapInPandas(run, "doc_id long, ids array<int>, decoded string")


def encode_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Like ``encode_documents``, with digests in place of ids and text: ``(doc_id,
    n_tokens, ids_sha256, decoded_sha256)``. The first digest is over the decimal
    ids joined by commas, the second over the decoded text in UTF-8."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(model)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = codec.encode_words(text)
                decoded = codec.text_of(words[0][0] if words else [], b"".join([raw for _, _, raw in words]))
                rows.append((doc_id, sum([len(ids) for ids, _, _ in words]), _sha(",".join([s for _, s, _ in words])), _sha(decoded)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]).astype({"doc_id": "Int64", "n_tokens": "int64"})

    return texts_in_batches(docs).mapInPandas(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
