import numpy as np

from geopulse.llm.quality import mark_quality, trusted_sample

SCHEMA = "doc_id long, text string, kept string"


def plain_counts(text):
    """Counts of the repetition rules, written as plain loops."""
    words = (text or "").encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = {w: windows.count(w) for w in set(windows)} if len(windows) < 2000 else {w: 2 for w in set(windows)}
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    chars = sum(len(w.decode()) for w in words)
    return len(words), chars, sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_counts_and_rules_match_plain_loops(spark):
    rng = np.random.default_rng(2)
    words = ["the", "of", "naïve", "a", "#tag", "x|y", "end.", "z"]
    texts = [" ".join(rng.choice(words, n)) for n in (0, 1, 2, 3, 4, 30, 49, 50, 200, 800)]
    texts += [" ".join(f"w{i}" for i in range(n)) for n in (49, 50, 300)]
    texts += [None, "", " \t\n ", "a b a b a b", "\na b c\na b c\n\n \na b c \n", "line one two\x0bthree\x0cfour\rfive", "same " * 6000]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in mark_quality(df, df.select("doc_id").limit(0)).collect()}
    for i, text in enumerate(texts):
        r, want = got[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.score == 0 and r.kept == (not r.base_failed)


def test_text_unlike_the_trusted_sample_goes(spark):
    rng = np.random.default_rng(4)
    good, bad = ([f"{p}{i}" for i in range(300)] for p in "gb")
    text = lambda words: " ".join(rng.choice(words, 120))
    rows = [(i, text(good if i % 4 else bad), "own") for i in range(200)] + [(None, text(good), None)]
    df = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), None) for i in range(60)] + [(None, 1, 0), (1, 1, 0), (5, 1, 1)], "doc_id long, quality int, toxic int")
    trusted = trusted_sample(labels)
    assert trusted.count() == 45
    kept = mark_quality(df, trusted).where("kept").collect()
    assert {r.doc_id for r in kept} == {i for i in range(200) if i % 4} | {None}
    assert mark_quality(df.limit(0), trusted).collect() == []


def test_clean_text_of_groups_with_few_trusted_documents_stays(spark):
    rng = np.random.default_rng(6)
    words = {g: [f"{g}{i}" for i in range(300)] for g in ("en", "de", "fr", "en-law", "junk")}
    text = lambda g: " ".join(rng.choice(words[g], 120))
    # three languages, one source with words of its own, and made-up junk in every language
    kinds = [("en", "web", "en")] * 6 + [("de", "web", "de"), ("fr", "web", "fr"), ("en", "law", "en-law")] * 2
    rows = [(i, text(kinds[i % 12][2]), *kinds[i % 12][:2]) for i in range(600)]
    rows += [(600 + i, text("junk"), ("en", "de", "fr")[i % 3], "web") for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    # German and the law texts have a tenth of the trusted documents that they should have, French has none
    few = {"en": 1, "de": 10, "en-law": 10}
    named = [(i,) for i in range(600) if (g := kinds[i % 12][2]) in few and i // 12 % few[g] == 0]
    trusted = spark.createDataFrame(named, "doc_id long")
    kept = {r.doc_id for r in mark_quality(df, trusted, groups=("lang", "source")).where("kept").collect()}
    assert kept >= set(range(600))
    assert not [i for i in kept if i >= 600 and i % 3 == 0]


def test_a_source_of_nothing_but_junk_goes(spark):
    rng = np.random.default_rng(7)
    words = {g: [f"{g}{i}" for i in range(300)] for g in ("en", "de", "junk")}
    text = lambda g: " ".join(rng.choice(words[g], 120))
    # made-up junk fills a source of its own, and German has a tenth of the trusted documents that it should have
    rows = [(i, text(g := ("en", "de")[i % 2]), g, "web") for i in range(600)]
    rows += [(600 + i, text("junk"), "en", "spam") for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    trusted = df.where("doc_id < 600 AND (lang = 'en' AND doc_id % 4 = 0 OR doc_id % 40 = 1)").select("doc_id")
    kept = {r.doc_id for r in mark_quality(df, trusted, groups=("lang", "source")).where("kept").collect()}
    assert kept == set(range(600))
