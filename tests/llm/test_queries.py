"""The digest columns of the corpus queries, recomputed plainly from small made-up documents."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from geopulse.llm import queries

PASSAGE = "this passage of made-up text is long enough to count as repeated " * 8
TEXTS = [
    None, "", "plain words only", f"first {PASSAGE}", f"{PASSAGE} second", "plain words only",
    "write to jo@example.org or +61 (2) 5550 1234 from 10.0.0.1", "é漢字 " * 900,
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_token_columns(spark, docs):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    for r in queries.token_counts(spark, docs).collect():
        n = len(ids[r.doc_id])
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((TEXTS[r.doc_id] or "").encode()), n, n > 512)
    found = queries.packed_sequences(spark, docs).collect()
    for r in found:
        own = np.array([*ids[r.doc_id], 0], "<u4")
        assert r.ids_crc32 == zlib.crc32(own[r.start : r.start + r.length].tobytes())
    assert sum(r.length for r in found) == sum(len(x) + 1 for x in ids)


def test_copies_and_repeated_passages(spark, docs):
    for r in queries.exact_copies(spark, docs).collect():
        same = [i for i, t in enumerate(TEXTS) if (t or "") == (TEXTS[r.doc_id] or "")]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == sha256((TEXTS[r.doc_id] or "").encode())
    data = [(t or "").encode() for t in TEXTS]
    seen: dict[bytes, int] = {}
    for text in data:
        for i in range(len(text) - 399):
            seen[text[i : i + 400]] = seen.get(text[i : i + 400], 0) + 1
    for r in queries.repeated_passages(spark, docs).collect():
        text = data[r.doc_id]
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if text else 0
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(text), int(gone.sum()), spans, sha256(kept))


def test_personal_data_columns(spark, docs):
    found = {r.doc_id: r for r in queries.personal_data(spark, docs).collect()}
    r = found[6]
    assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == (1, 1, 0, 1)
    text = TEXTS[6]
    parts = [("email", "jo@example.org"), ("phone", "+61 (2) 5550 1234"), ("ip", "10.0.0.1")]
    want = ",".join(f"{k}:{text.index(s)}:{text.index(s) + len(s)}" for k, s in parts)
    assert r.spans == want and r.base_sha256 == sha256(want.encode())
    assert found[0].base_sha256 == sha256(b"") and found[0].spans == ""
