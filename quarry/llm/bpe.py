"""Byte-level BPE as a streaming transducer.

A merge can depend on text to its right, but only so far: ``sufficient_lookahead``
derives from the merge list how many bytes that is at most.  The encoder takes a
text in chunks of any size and emits a token as soon as no further input can
change it, so its memory does not grow with the text, not even inside one endless
run of letters.  The decoder turns ids back into text with an incremental UTF-8
state machine, so a character may be spread over several tokens and chunks.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 16
WINDOW_BYTES = 1 << 12
CACHED_PIECES = 300_000
# White space as the vocabulary's own splitter knows it.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _ranges(category: str) -> str:
    """The characters of a Unicode category below U+10000, as ranges."""
    known = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    return "".join(f"{re.escape(m[0][0])}-{re.escape(m[0][-1])}" for m in regex.finditer(category + "+", known))


def _pieces(letter: str, digit: str) -> str:
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{SPACE}{letter}{digit}]+"
            rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


ANY_PIECES = regex.compile(_pieces(r"\p{L}", r"\p{N}"))
# The same for texts without characters from U+10000 on: the re package then looks
# characters up in a bitmap, which is more than twice as fast.
PLAIN_PIECES = re.compile(_pieces(_ranges(r"\p{L}"), _ranges(r"\p{N}")))
# What a piece that is still open can go on with, tried in this order on its last character.
RUNS = [regex.compile(x) for x in (r"\p{L}+", r"\p{N}+", rf"[{SPACE}]+(?![^{SPACE}])", rf"[^{SPACE}\p{{L}}\p{{N}}]+")]


def splitter(text: str) -> re.Pattern | regex.Pattern:
    plain = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
    return PLAIN_PIECES if plain else ANY_PIECES


def byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary file: printable
    Latin-1 characters for themselves, the others for 256 and up in turn."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


@dataclass
class BpeModel:
    """``tokens``: the bytes of each id. ``merges``: the rank of each pair of ids,
    the left one shifted by 32 bits.
    ``made``: the id that the merge of each rank makes. ``special``: ids of strings
    that are cut out of a text first. ``pieces``: ids of pieces met lately."""

    tokens: list[bytes]
    merges: dict[int, int]
    made: list[int]
    special: dict[str, int]
    lookahead: int
    pieces: dict[str, list[int]] = field(default_factory=dict)


def sufficient_lookahead(tokens: list[bytes], merges: dict[tuple[int, int], int], made: list[int]) -> int:
    """Bytes after the end of a token on which it can depend, at most.

    Merges are taken by rank.  ``reach[t]`` is how far beyond its end the presence
    of token t can depend on the text so far: when t merges with a right neighbour
    v, on v and all that v depends on; when t is made of u and v, on what they do.
    """
    reach = [0] * len(tokens)
    for (u, v), rank in sorted(merges.items(), key=lambda m: m[1]):
        t = made[rank]
        reach[t] = max(reach[t], reach[v], reach[u] - len(tokens[v]))
        reach[u] = max(reach[u], len(tokens[v]) + reach[v])
    return max((len(t) + r for t, r in zip(tokens, reach)), default=0)


def load_bpe(path: str) -> BpeModel:
    """Read a byte-level BPE vocabulary in the JSON form of the tokenizers package."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    to_byte = {c: b for b, c in enumerate(byte_letters())}
    vocab = spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [b""] * (max([*vocab.values(), *special.values()]) + 1)
    for text, i in vocab.items():
        tokens[i] = bytes(to_byte[c] for c in text)
    for text, i in special.items():
        tokens[i] = text.encode()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    merges = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
    made = [vocab[a + b] for a, b in pairs]
    lookahead = sufficient_lookahead(tokens, merges, made)
    # One number for a pair of ids is found faster than a tuple.
    return BpeModel(tokens, {a << 32 | b: rank for (a, b), rank in merges.items()}, made, special, lookahead)


class Encoder:
    """Ids of a text that arrives in chunks; see the module's description."""

    def __init__(self, model: BpeModel):
        self.model = model
        self.of_byte = [0] * 256
        for i in reversed(range(len(model.tokens))):
            if len(model.tokens[i]) == 1:
                self.of_byte[model.tokens[i][0]] = i
        self.cut = re.compile("|".join(map(re.escape, sorted(model.special, key=len, reverse=True))) or "(?!)")
        # A piece is final when this many characters after it are known: two for 're,
        # or as many as may turn out to be a special string.
        self.hold = max([2, *map(len, model.special)])
        self.held, self.tail, self.run = "", b"", None

    def encode(self, text: str) -> list[int]:
        """All ids of one whole text."""
        out: list[int] = []
        for at in range(0, len(text), CHUNK_CHARS):
            out += self.feed(text[at:at + CHUNK_CHARS])
        return out + self.finish()

    def feed(self, chunk: str) -> list[int]:
        """The ids that ``chunk`` makes final."""
        text, out, at = self.held + chunk, [], 0
        for m in self.cut.finditer(text):
            out += self._pieces(text[at:m.start()], True)[0]
            out.append(self.model.special[m[0]])
            at = m.end()
        ids, self.held = self._pieces(text[at:], False)
        return out + ids

    def finish(self) -> list[int]:
        """The ids of what is left; the encoder is then ready for the next text."""
        ids, self.held = self._pieces(self.held, True)
        return ids

    def _pieces(self, text: str, last: bool) -> tuple[list[int], str]:
        """Ids of the final pieces of ``text``, and the characters after them."""
        out: list[int] = []
        at = 0
        if self.run:  # a long piece goes on
            m = self.run.match(text)
            end = m.end() if m else 0
            if not last and end + self.hold > len(text):
                return self._open(text[:max(0, end - self.hold)]), text[max(0, end - self.hold):]
            out, self.run, at = self._close(text[:end]), None, end
        pieces = splitter(text).findall(text, at)
        rest = ""
        if not last:
            size = 0
            while pieces and size < self.hold:
                size += len(pieces.pop())
            rest = text[len(text) - size:]
        cache = self.model.pieces
        for piece in pieces:
            ids = cache.get(piece)
            if ids is None:
                ids = self._piece(piece)
            out += ids
        if len(rest) > WINDOW_BYTES:
            piece = splitter(rest).match(rest)[0]
            if len(piece) > WINDOW_BYTES:
                self.run = next(r for r in RUNS if r.fullmatch(piece[-1]))
                end = len(piece) - self.hold
                return out + self._open(rest[:end]), rest[end:]
        return out, rest

    def _piece(self, piece: str) -> list[int]:
        if len(piece) > WINDOW_BYTES:
            return self._close(piece)
        ids = self._merge(piece.encode())
        if len(piece) <= 64:
            cache = self.model.pieces
            if len(cache) >= CACHED_PIECES:  # the older half goes
                for old in list(islice(cache, CACHED_PIECES // 2)):
                    del cache[old]
            cache[piece] = ids
        return ids

    def _open(self, text: str) -> list[int]:
        """Feed part of a long piece: a window at a time, keeping the tokens whose
        end lies the model's lookahead before the window's end."""
        self.tail += text.encode()
        out: list[int] = []
        window = max(WINDOW_BYTES, 4 * self.model.lookahead)
        at = 0
        while len(self.tail) - at > window:
            sure = at + window - self.model.lookahead
            for i in self._merge(self.tail[at:at + window]):
                if at + len(self.model.tokens[i]) > sure:
                    break
                out.append(i)
                at += len(self.model.tokens[i])
        self.tail = self.tail[at:]
        return out

    def _close(self, text: str) -> list[int]:
        out = self._open(text)
        out += self._merge(self.tail)
        self.tail = b""
        return out

    def _merge(self, data: bytes) -> list[int]:
        """Apply the merges to one piece: lowest rank first, then leftmost."""
        ids = [self.of_byte[b] for b in data]
        merges, made, none = self.model.merges, self.model.made, len(self.model.made)
        ranks = [merges.get(a << 32 | b, none) for a, b in zip(ids, ids[1:])]
        if len(ids) <= 64:
            while ranks and (rank := min(ranks)) < none:
                i = ranks.index(rank)
                ids[i:i + 2] = [made[rank]]
                del ranks[i]
                if i:
                    ranks[i - 1] = merges.get(ids[i - 1] << 32 | ids[i], none)
                if i < len(ranks):
                    ranks[i] = merges.get(ids[i] << 32 | ids[i + 1], none)
            return ids
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(ranks) if rank < none]
        heapq.heapify(queue)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if j >= end or ids[i] != left or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = made[rank], -1, after[j]
            if after[j] < end:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (rank := merges.get(ids[a] << 32 | ids[b], none)) < none:
                    heapq.heappush(queue, (rank, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]


class Decoder:
    """Text of ids that arrive in chunks; bytes that are no UTF-8 give U+FFFD."""

    def __init__(self, model: BpeModel):
        self.tokens = model.tokens
        self.state = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        text = self.state.decode(b"".join(map(self.tokens.__getitem__, ids)), last)
        if last:
            self.state.reset()
        return text


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Bpe:
    """Encode and decode columns with one vocabulary.

    The driver reads the file and broadcasts the model, whose size is that of the
    vocabulary.  Null texts and null id lists count as empty.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.model = spark.sparkContext.broadcast(load_bpe(path))

    def encode(self, text: Column) -> Column:
        """The ids of each whole text, as an array of integers."""
        model = self.model

        @F.arrow_udf("array<int>")
        def ids_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(model.value)
            for column in columns:
                yield _id_lists([np.array(encoder.encode(value.as_py() or ""), np.int32) for value in column])

        return ids_of(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """The text of each list of ids."""
        model = self.model

        @F.arrow_udf("string")
        def text_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(model.value)
            for column in columns:
                yield pa.array([decoder.feed(v.values.to_numpy().tolist() if v.is_valid else (), True) for v in column], pa.string())

        return text_of(ids)

    def round_trip(self, text: Column) -> Column:
        """``ids`` of each whole text and the ``text`` decoded from them, as a struct.
        The same as ``encode`` and then ``decode``, with half the Python processes."""
        model = self.model

        @F.arrow_udf("struct<ids: array<int>, text: string>")
        def both_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder, decoder = Encoder(model.value), Decoder(model.value)
            for column in columns:
                ids, texts = [], []
                for value in column:
                    found = encoder.encode(value.as_py() or "")
                    ids.append(np.array(found, np.int32))
                    texts.append(decoder.feed(found, True))
                yield pa.StructArray.from_arrays([_id_lists(ids), pa.array(texts, pa.string())], names=["ids", "text"])

        return both_of(text.cast("string"))


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids or [np.zeros(0, np.int32)])))
