"""Packed sequences hold every token once, without gaps, and are about as few as best fit makes them."""

import bisect
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from geopulse.llm.packing import pack, sequences, token_encoder, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for these tests: special strings, white space of all kinds, letters of several scripts.
ODD = ["a <|endoftext|> b<|endoftext|>", "  x \n\n\n y\t\t z  ", "don't l'été 漢字 \U0001f600", " x　 y", " " * 300_000 + "x", "ab" * 5000, "\0"]


def best_fit(sizes: list[int], length: int) -> int:
    """Sequences that placing documents one by one needs, the longest first, each in the smallest gap that holds it."""
    gaps, opened = [], 0
    for size in sorted(sizes, reverse=True):
        i = bisect.bisect_left(gaps, size)
        opened += i == len(gaps)
        gap = (length if i == len(gaps) else gaps.pop(i)) - size
        bisect.insort(gaps, gap)
    return opened


def test_token_ids_equal_the_librarys():
    encode, plain = token_encoder(open(TOKENIZER, "rb").read()), Tokenizer.from_file(TOKENIZER)
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choices("ab 'st\né.,1١ <|>", k=60)) for _ in range(2000)]
    for text in texts:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_pieces_hold_all_tokens(spark):
    texts = [None, "", *ODD, "one two three four five six seven", "one two"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    found = defaultdict(list)
    for r in token_pieces(docs, TOKENIZER, length=4, end=7).collect():
        found[r.doc_id].append(r)
    plain = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 7]
        rows = sorted(found[i], key=lambda r: r.piece)
        assert [r.piece for r in rows] == list(range(len(rows))) and all(r.length == 4 for r in rows[1:])
        assert [r.start for r in rows] == np.cumsum([0, *(r.length for r in rows[:-1])]).tolist()
        assert np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist() == ids


@pytest.mark.parametrize("kind", ["mixed", "short", "equal", "hot", "full", "single", "none"])
def test_sequences_are_gapless_and_few(spark, kind):
    draw, length = random.Random(kind), 256
    sizes = {
        "mixed": [min(length, int(draw.lognormvariate(4.3, 1)) + 1) for _ in range(1500)],
        "short": [draw.randint(1, 9) for _ in range(3000)],
        "equal": [75] * 400,
        "hot": [97] * 500 + [draw.randint(1, length) for _ in range(700)],
        "full": [length] * 30,
        "single": [3],
        "none": [],
    }[kind]
    rows = spark.createDataFrame([(i, s, "kept") for i, s in enumerate(sizes)], "n long, length int, offset string")
    packed = pack(rows, length=length).collect()
    assert Counter(r.n for r in packed) == Counter(range(len(sizes))) and all(r.length == sizes[r.n] for r in packed)
    by_sequence = defaultdict(list)
    for r in packed:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts in by_sequence.values():
        parts.sort()
        ends = np.cumsum([0, *(n for _, n in parts)]).tolist()
        assert [at for at, _ in parts] == ends[:-1] and ends[-1] <= length
    assert len(by_sequence) <= best_fit(sizes, length) * 1.01 + 1


def test_sizes_beyond_a_sequence_are_refused(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack(spark.createDataFrame([(9,)], "length int"), length=8)


def test_sequences_join_their_pieces(spark):
    docs = spark.createDataFrame([(i, "word " * i) for i in range(30)], "doc_id long, text string")
    packed = pack(token_pieces(docs, TOKENIZER, length=32), length=32)
    whole = {r.sequence_id: r for r in sequences(packed).collect()}
    for r in packed.collect():
        assert whole[r.sequence_id].ids[4 * r.offset : 4 * (r.offset + r.length)] == r.ids
    assert sum(r.length for r in whole.values()) == packed.groupBy().sum("length").first()[0]
