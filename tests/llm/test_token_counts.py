import os
import random
from pathlib import Path

from tokenizers import Tokenizer

from geopulse.llm import token_counts
from geopulse.llm.token_counts import TokenCounter, count_tokens, read_cache

SCHEMA = "id long, text string, n_tokens string"


def test_counts_equal_the_library_and_are_cached(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, cache = Tokenizer.from_file(file), str(tmp_path / "cache")
    texts = ["Hello world", "Hello world", " hello  world\n", None, "", "é漢🙂", "<|endoftext|> inside", "a" * 50_000, "word " * 30_000]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA)
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.id: r.n_tokens for r in count_tokens(df, file, cache).collect()} == want
    assert read_cache(df, cache).count() == 7
    more = df.unionByName(spark.createDataFrame([(99, "new text", None)], SCHEMA))
    assert {r.id: r.n_tokens for r in count_tokens(more, file, cache).collect()} == want | {99: 2}
    assert read_cache(df, cache).count() == 8
    other = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert {r.n_tokens for r in count_tokens(df.where("id = 0"), other, cache).collect()} == {2}
    assert count_tokens(df.limit(0), file, str(tmp_path / "none")).collect() == []


def test_counting_by_word_equals_encoding_whole_texts(monkeypatch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(token_counts, "SPLIT", 40)
    monkeypatch.setattr(token_counts, "REMEMBERED", 500)
    own, draw = TokenCounter(Path(file).read_bytes()), random.Random(3)
    assert own.by_word
    # Made up: words, marks and every kind of white space and control character in random order.
    parts = [*" \t\n\r\v\f\x1c\x1f\x85\xa0\u2003\u2028\u3000\u200b\ufeff\x00", " ", " ", "'s", "'", "don't", "12", "é", "漢", "\u0308", "!?", "the", "Word", "<|endoftext|>", "<|end"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(4000)]
    assert own.count(texts) == own.encoded(texts)
