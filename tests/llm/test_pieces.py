import os
import random

import pytest
import sentencepiece

from geopulse.llm.pieces import decode_texts, encode_texts

SCHEMA = "id long, text string, decoded string"


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(1)
    parts = ["the", " ", "  ", "ing", "é", "é", "\n", "\t", "0", "1999", "🙂", "漢字", "a", "b", "A", "tion", ".", "!!", "\x00", "ß", "▁", "<s>", "​", "qu"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(1500)]
    letters = ["".join(rng.choice("aeinorst ") for _ in range(200)) for _ in range(300)]
    return made + letters + ["", None, " ", "   ", "x" * 4000, " " * 1000, "word " * 20_000]


def test_pieces_equal_the_library_and_decode_to_the_text(spark, model):
    texts = odd_texts()
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in decode_texts(encode_texts(df, model), model).collect():
        text = texts[r.id] or ""
        assert r.pieces == library.encode(text), repr(text[:80])
        assert r.decoded == text.replace("▁", " ")
    assert decode_texts(encode_texts(df.limit(0), model), model).collect() == []
