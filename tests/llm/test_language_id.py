import numpy as np

from geopulse.llm import language_id
from geopulse.llm.language_id import identify_language, learn_languages, new_weights, slopes_of


def test_slopes_match_small_changes_of_the_weights():
    rng = np.random.default_rng(1)
    weights = {k: w.astype(np.float64) for k, w in new_weights(3, rng).items()}
    text, labels = rng.integers(0, 5, (7, 6)).astype(np.uint8), rng.integers(0, 3, 6)
    _, slopes = slopes_of(weights, text, labels)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        changed = []
        for change in (1e-2, -1e-2):
            other = {k: w.copy() for k, w in weights.items()}
            other[name][at] += change
            changed.append(slopes_of(other, text, labels)[0])
        assert np.isclose(slope[at], (changed[0] - changed[1]) / 2e-2, rtol=2e-2), name


def test_held_out_texts_are_recognised(spark):
    rng = np.random.default_rng(2)
    syllables = {"x": ["ka", "to", "mi", "ré"], "y": ["str", "ing", "ed", "ou"], "z": ["щи", "ко", "на", "ты"]}
    make = lambda name, n: " ".join("".join(rng.choice(syllables[name], 3)) for _ in range(n))
    rows = [(i, make("xyz"[i % 3], int(rng.integers(2, 80))), "xyz"[i % 3], "own") for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    odd = [(900, None, "x", None), (901, "", None, None), (902, "12 !", "y", None), (903, make("z", 40_000), None, None), (None, make("x", 9), None, None)]
    languages, weights = learn_languages(df.where("doc_id < 150").unionByName(spark.createDataFrame(odd[:3], df.schema)))
    assert languages == ["x", "y", "z"]
    tested = df.where("doc_id >= 150").unionByName(spark.createDataFrame(odd, df.schema))
    got = {r.doc_id: r for r in identify_language(tested, languages, weights).collect()}
    assert np.mean([got[i].lang_pred == "xyz"[i % 3] for i in range(150, 300)]) > 0.97
    assert [got[i].lang_pred for i in (900, 901, 902, 903, None)] == ["und", "und", "und", "z", "x"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = learn_languages(df.limit(0))
    assert nothing == ([], {}) and {r.lang_pred for r in identify_language(tested, *nothing).collect()} == {"und"}
