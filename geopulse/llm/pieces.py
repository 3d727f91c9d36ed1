"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch are concatenated and their suffixes sorted. A
binary search for each piece of the vocabulary gives the range of suffixes that
begin with it: everywhere it occurs. These occurrences are the edges of a
lattice over the text. Sorted by position they are relaxed from left to right:
an edge extends the pieces before it if merging characters by the model's
priorities leaves both side by side, which is true of exactly one edge into each
position. The result equals the library's, whose merges never cross a blank.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import text_of

BLANK = "▁"
#: Words whose pieces a Python worker remembers.
REMEMBERED = 500_000
#: Bytes of distinct words that are indexed at a time.
INDEXED = 1 << 20
#: Blanks followed by a word; merges never join a word with the blank after it.
WORD = re.compile(" *[^ ]+| +")


class Spelling:
    """What the pieces of a SentencePiece BPE model with byte fallback stand for."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or spec.name != "identity" or spec.remove_extra_whitespaces:
            raise ValueError("only BPE models that keep the text as it is are supported")
        self.proto = proto
        self.prefix = " " if spec.add_dummy_prefix else ""
        self.text = {i: p.piece.replace(BLANK, " ") for i, p in enumerate(proto.pieces) if p.type == 1}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == 6}
        self.plain = [b""] * len(proto.pieces)
        for i, p in self.text.items():
            self.plain[i] = p.encode()
        for value, i in self.bytes.items():
            self.plain[i] = bytes([value])

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids; control pieces have none."""
        return b"".join([self.plain[i] for i in ids]).decode("utf-8", "replace")[len(self.prefix) :]


class Pieces(Spelling):
    """The model as texts are encoded with it."""

    def __init__(self, model: bytes):
        super().__init__(model)
        normal = self.text
        if any(re.search("[^ ] ", p) for p in normal.values()):
            raise ValueError("a piece reaches over the end of a word")
        self.ids = {p: i for i, p in normal.items()}
        self.scores = {p: self.proto.pieces[i].score for p, i in self.ids.items()}
        self.characters = {p for p in self.ids if len(p) == 1}
        spelled = sorted((p.encode(), i) for i, p in normal.items())
        self.lengths, self.numbers = np.array([len(p) for p, _ in spelled]), np.array([i for _, i in spelled])
        self.first = np.array([int.from_bytes(p[:8].ljust(8, b"\0"), "big") for p, _ in spelled], np.uint64)
        self.last = np.array([int.from_bytes(p[:8].ljust(8, b"\xff"), "big") for p, _ in spelled], np.uint64)
        self.rests = [(k, p[8:]) for k, (p, _) in enumerate(spelled) if len(p) > 8]
        self.byte_ids = np.array([self.bytes.get(b, -1) for b in range(256)])
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.asked, self.fits = np.zeros(1 << 22, np.int64), np.zeros(1 << 22, bool)

    def merged(self, text: str) -> list[str]:
        """Merge neighbours by priority, leftmost first, until no piece results. For short strings."""
        parts = list(text)
        while True:
            best = max(
                ((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores),
                default=None,
            )
            if best is None:
                return parts
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def side_by_side(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece can follow the one before it (-1: nothing, or a character without a piece).

        Answers are remembered in a table with one place for each hash of a pair.
        """
        pairs = (before.astype(np.int64) + 2) << 32 | piece
        places = ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)
        unknown = self.asked[places] != pairs
        fits = self.fits[places]
        if unknown.any():
            asked, which = np.unique(pairs[unknown], return_inverse=True)
            answers = []
            for pair in asked.tolist():
                a, b = (pair >> 32) - 2, self.text[pair & 0xFFFFFFFF]
                left = [self.text[a]] if a >= 0 else []
                answers.append(self.merged("".join(left) + b) == [*left, b])
            fits[unknown] = np.array(answers)[which]
            self.asked[places[unknown]], self.fits[places[unknown]] = pairs[unknown], fits[unknown]
        return fits

    def edges(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every occurrence of a piece in ``text``.

        Suffixes are sorted by their first eight bytes; what longer pieces have beyond these is compared in turn.
        """
        padded = np.frombuffer(text + b"\0" * 8, np.uint8)
        suffixes = np.lib.stride_tricks.as_strided(padded, (len(text), 8), (1, 1)).copy().view(">u8").ravel().astype(np.uint64)
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.first), np.searchsorted(suffixes, self.last, "right")
        longer = []
        for k, rest in self.rests:
            if low[k] < high[k]:
                longer += [(int(i), k) for i in order[low[k] : high[k]] if text.startswith(rest, i + 8)]
                high[k] = low[k]
        counts = high - low
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts, which = order[np.repeat(low, counts) + within], np.repeat(np.arange(len(counts)), counts)
        if longer:
            starts, which = (np.concatenate(x) for x in zip((starts, which), np.array(longer).T))
        return starts, starts + self.lengths[which], self.numbers[which]

    def segment(self, words: list[str]) -> list[bytes]:
        """The piece ids of each word as 32-bit numbers, all words matched together."""
        encoded = [w.encode() for w in words]
        text = b"\0".join(encoded) + b"\0"
        begins = np.cumsum([0, *(len(w) + 1 for w in encoded)])
        starts, ends, ids = self.edges(text)
        alone = []  # characters without a piece of their own become bytes
        for begin, word in zip(begins.tolist(), words):
            if not self.characters.issuperset(word):
                for c in word:
                    size = len(c.encode())
                    if c not in self.characters:
                        alone.extend((i, i + 1, -1) for i in range(begin, begin + size))
                    begin += size
        if alone:
            starts, ends, ids = (np.concatenate(x) for x in zip((starts, ends, ids), np.array(alone).T))
        depth = ends - np.repeat(begins[:-1], np.diff(begins))[starts]
        order = np.argsort(depth.astype(np.uint16) if depth.max(initial=0) < 1 << 16 else depth, kind="stable")
        starts, ends, ids, depth = starts[order], ends[order], ids[order], depth[order]
        last = np.full(len(text) + 1, -2)  # the piece that ends here; -1: a boundary; -2: none
        last[begins] = -1
        back = np.zeros(len(text) + 1, np.int64)
        steps = np.flatnonzero(np.concatenate([[True], depth[1:] != depth[:-1], [True]])) if len(depth) else []
        for i, j in zip(steps, steps[1:]):  # all edges that end equally deep in their words
            start, end, piece = starts[i:j], ends[i:j], ids[i:j]
            reached = last[start] != -2
            start, end, piece = start[reached], end[reached], piece[reached]
            fits = piece < 0
            fits[~fits] = self.side_by_side(last[start[~fits]], piece[~fits])
            last[end[fits]], back[end[fits]] = piece[fits], start[fits]
        # follow the links of all words from their ends to their beginnings
        word, at, steps, characters = np.arange(len(words)), begins[1:] - 1, [], np.frombuffer(text, np.uint8)
        going = at > begins[:-1]
        while going.any():
            word, at = word[going], at[going]
            steps.append((word, np.where(last[at] >= 0, last[at], self.byte_ids[characters[at - 1]])))
            at = back[at]
            going = at > begins[word]
        counts = np.bincount(np.concatenate([w for w, _ in steps]), minlength=len(words)) if steps else np.zeros(len(words), int)
        ends = np.cumsum(counts)
        ids = np.zeros(ends[-1], np.int32)
        for step, (word, found) in enumerate(steps):
            ids[ends[word] - 1 - step] = found
        ids, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        for words in (WORD.findall(self.prefix + t.replace(BLANK, " ")) if t else [] for t in texts):
            yield np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def learn(self, texts: list[str]) -> None:
        """Segment the words of ``texts`` that are not remembered, a bounded number of characters at a time.

        Words that don't come up again for a while are forgotten.
        """
        if len(self.words) > REMEMBERED // 2:
            self.words, self.earlier = {}, self.words
        new: dict[str, None] = {}
        for text in texts:
            new.update(dict.fromkeys(WORD.findall(self.prefix + text.replace(BLANK, " "))))
        part, size = [], 0
        for word in new:
            if word in self.words:
                continue
            if word in self.earlier:
                self.words[word] = self.earlier[word]
                continue
            part.append(word)
            size += len(word)
            if size > INDEXED:
                self.words.update(zip(part, self.segment(part)))
                part, size = [], 0
        if part:
            self.words.update(zip(part, self.segment(part)))


@cache
def loaded(model: bytes) -> Pieces:
    """The model, parsed once in each Python worker."""
    return Pieces(model)


@cache
def spelling(model: bytes) -> Spelling:
    """The part of the model that decoding needs, parsed once in each Python worker."""
    return Spelling(model)


def in_parts(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of a batch in lists of about ``INDEXED`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1])
        if size > INDEXED:
            yield part
            part, size = [], 0
    yield part


def encoder(model: str) -> Callable[[Column], Column]:
    """A column function from text to piece ids, for the model file ``model`` (read here, sent along)."""
    content = Path(model).read_bytes()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pieces, ids, ends = loaded(content), [np.zeros(0, np.int32)], [0]
        for part in in_parts(texts):
            pieces.learn(part)
            for found in pieces.encode(part):
                ids.append(found)
                ends.append(ends[-1] + len(found))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))

    return encode.asNondeterministic()  # else Spark encodes anew for every later column that uses the pieces


def decoder(model: str) -> Callable[[Column], Column]:
    """A column function from piece ids back to text."""
    content = Path(model).read_bytes()

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        pieces = spelling(content)
        return pa.array([pieces.decode(x.values.to_pylist()) if x.is_valid else None for x in ids], pa.string())

    return decode


def encode_texts(df: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``df`` with ``pieces``, the ids of each text's pieces; null and empty texts have none."""
    return df.withColumn("pieces", encoder(model)(text_of(text)))


def decode_texts(df: DataFrame, model: str, pieces: str = "pieces") -> DataFrame:
    """``df`` with ``decoded``, the text that its piece ids stand for; null ids give null."""
    return df.withColumn("decoded", decoder(model)(F.col(pieces)))
