"""Language identification with a small bidirectional recurrent network over bytes.

Two gated recurrent units read a text's bytes in windows, one forwards and one
backwards. Together they give every byte a probability for each language; a
document's probabilities are the mean over its bytes. The network is trained
here with numpy, by backpropagation through time, on a bounded labelled sample.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Units of each direction, and bytes of a window.
HIDDEN, WINDOW = 8, 64
#: Windows that are run at a time.
TOGETHER = 2048
#: Training: documents of each language at most, characters of each, steps, windows of a step and step size.
DOCUMENTS, CHARACTERS, STEPS, BATCH, RATE = 400, 4000, 400, 256, 0.02
UNKNOWN = "und"

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def read(inputs: np.ndarray, within: np.ndarray, text: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one direction after each byte: (time, units, windows). ``text``: (time, windows).

    ``inputs`` holds what each byte adds to the update gate, the reset gate and
    the candidate, ``within`` what the state before adds. ``keep`` gathers what
    the backward pass needs.
    """
    n = within.shape[1]
    state = np.zeros((n, text.shape[1]), np.float32)
    states = np.empty((len(text), *state.shape), np.float32)
    for t, column in enumerate(text):
        x, own = np.take(inputs, column, axis=1, mode="clip"), within @ state
        gates = sigmoid(x[: 2 * n] + own[: 2 * n])
        update, reset = gates[:n], gates[n:]
        candidate = np.tanh(x[2 * n :] + reset * own[2 * n :])
        if keep is not None:
            keep.append((state, update, reset, own[2 * n :], candidate))
        states[t] = state = candidate + update * (state - candidate)
    return states


def read_back(within: np.ndarray, text: np.ndarray, keep: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of ``inputs`` and ``within``, given those of the states: backpropagation through time."""
    n, bytes_ = within.shape[1], np.eye(256, dtype=np.float32)
    d_inputs, d_within, d_state = np.zeros((3 * n, 256), np.float32), np.zeros_like(within), np.zeros_like(slopes[0])
    for t in range(len(text) - 1, -1, -1):
        state, update, reset, own, candidate = keep[t]
        d_state = d_state + slopes[t]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (state - candidate) * update * (1 - update)
        d_reset = d_candidate * own * reset * (1 - reset)
        d_inputs += np.concatenate([d_update, d_reset, d_candidate]) @ bytes_[text[t]]
        d_own = np.concatenate([d_update, d_reset, d_candidate * reset])
        d_within += d_own @ state.T
        d_state = d_state * update + within.T @ d_own
    return d_inputs, d_within


def probabilities(weights: Weights, text: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, ...]:
    """Probability of each language at each byte, (time, languages, windows), and the states of both directions."""
    ahead = read(weights["inputs_ahead"], weights["within_ahead"], text, keep and keep[0])
    behind = read(weights["inputs_behind"], weights["within_behind"], text[::-1], keep and keep[1])[::-1]
    scores = weights["out_ahead"] @ ahead + weights["out_behind"] @ behind + weights["bias"]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True), ahead, behind


def slopes_of(weights: Weights, text: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean loss over all bytes that are not padding, and its slope for every weight."""
    keep: tuple[list, list] = ([], [])
    found, ahead, behind = probabilities(weights, text, keep)
    real = (text > 0)[:, None, :] / max(np.count_nonzero(text), 1)
    wanted = np.eye(found.shape[1], dtype=np.float32)[labels].T
    loss = -float((np.log((found * wanted).sum(axis=1, keepdims=True) + 1e-9) * real).sum())
    d_scores = ((found - wanted) * real).astype(np.float32)
    out = {"bias": d_scores.sum(axis=(0, 2))[:, None]}
    for name, states, kept, order in (("ahead", ahead, keep[0], 1), ("behind", behind, keep[1], -1)):
        out[f"out_{name}"] = np.einsum("tlw,tuw->lu", d_scores, states)
        slopes = (weights[f"out_{name}"].T @ d_scores)[::order]
        out[f"inputs_{name}"], out[f"within_{name}"] = read_back(weights[f"within_{name}"], text[::order], kept, slopes)
    return loss, out


def new_weights(languages: int, rng: np.random.Generator) -> Weights:
    shapes = {"bias": (languages, 1)}
    for name in ("ahead", "behind"):
        shapes |= {f"inputs_{name}": (3 * HIDDEN, 256), f"within_{name}": (3 * HIDDEN, HIDDEN), f"out_{name}": (languages, HIDDEN)}
    return {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}


def train(texts: list[bytes], labels: list[int], languages: int, steps: int = STEPS, seed: int = 1) -> Weights:
    """Fit a network with Adam on random windows; each language is drawn equally often."""
    rng = np.random.default_rng(seed)
    weights = new_weights(languages, rng)
    mean, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    by_language = [[t for t, x in zip(texts, labels) if x == k] for k in range(languages)]
    for step in range(1, steps + 1):
        text, drawn = np.zeros((BATCH, WINDOW), np.uint8), rng.integers(0, languages, BATCH)
        for row, language in zip(text, drawn):
            own = by_language[language][rng.integers(len(by_language[language]))]
            length = WINDOW if rng.random() < 0.8 else int(rng.integers(3, WINDOW))  # texts may be short
            start = int(rng.integers(0, max(len(own) - length, 0) + 1))
            part = own[start : start + length]
            row[: len(part)] = np.frombuffer(part, np.uint8)
        _, slopes = slopes_of(weights, np.ascontiguousarray(text.T), drawn)
        rate = RATE * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in slopes.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return weights


def document_probabilities(weights: Weights, texts: list[bytes]) -> np.ndarray:
    """Mean probabilities over all bytes of each text, which must not be empty: (texts, languages)."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts])
    padded = b"".join(t.ljust(c * WINDOW, b"\0") for t, c in zip(texts, counts))
    windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)
    sums = np.empty((len(windows), len(weights["bias"])), np.float32)
    for i in range(0, len(windows), TOGETHER):
        text = np.ascontiguousarray(windows[i : i + TOGETHER].T)
        sums[i : i + TOGETHER] = np.einsum("tlw,tw->wl", probabilities(weights, text)[0], (text > 0).astype(np.float32))
    whole = np.add.reduceat(sums.astype(np.float64), np.cumsum(counts) - counts, axis=0)
    return whole / np.maximum(whole.sum(axis=1, keepdims=True), 1e-9)


def training_sample(df: DataFrame, text: str, label: str, key: str, most: int = DOCUMENTS) -> DataFrame:
    """``label`` and ``text`` of at most ``most`` rows of each label, chosen by hash; of a long text a part at a random place."""
    rows = df.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = rows.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    chance = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    start = F.floor(chance * 997 % 1 * F.greatest(F.length(text) - CHARACTERS, F.lit(0))).cast("int") + 1
    drawn = (
        rows.select(F.col(label).alias("label"), F.col(text).alias("text"), F.col(key).alias("key"), chance.alias("chance"), start.alias("start"))
        .join(F.broadcast(counts), "label")  # one row for each language
        .where(F.col("chance") * F.col("n") <= 2 * most)
        .select("label", "key", "chance", F.expr(f"substring(text, start, {CHARACTERS})").alias("text"))
    )
    place = F.row_number().over(Window.partitionBy("label").orderBy("chance", "key", "text"))
    return drawn.withColumn("place", place).where(F.col("place") <= most).select("label", "text")


def learn_languages(df: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id") -> tuple[list[str], Weights]:
    """The languages among the labels of ``df``, sorted, and a network trained to tell them apart."""
    rows = sorted(map(tuple, training_sample(df, text, label, key).collect()))
    languages = sorted({r[0] for r in rows})
    number = {name: i for i, name in enumerate(languages)}
    return languages, train([r[1].encode() for r in rows], [number[r[0]] for r in rows], len(languages)) if rows else {}


def identify_language(df: DataFrame, languages: list[str], weights: Weights, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if nothing was learned. Columns of these names are replaced.
    """

    def predict(texts: pa.Array) -> pa.Array:
        found = [{"lang": UNKNOWN, "score": 0.0}] * len(texts)
        part: list[tuple[int, bytes]] = []

        def finish() -> None:
            for (i, _), p in zip(part, document_probabilities(weights, [t for _, t in part]) if part else []):
                found[i] = {"lang": languages[int(p.argmax())], "score": float(p.max())}
            part.clear()

        size = 0
        for i, value in enumerate(texts):
            if languages and value.is_valid:
                part.append((i, value.as_py()))
                size += len(part[-1][1])
            if size > TOGETHER * WINDOW * 16:
                finish()
                size = 0
        finish()
        return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text).cast("binary"))
    found = F.arrow_udf(predict, "struct<lang: string, score: double>")(lettered)
    rows = df.drop("lang_pred", "score").withColumn("__found", found)
    return rows.withColumns({"lang_pred": F.col("__found.lang"), "score": F.col("__found.score")}).drop("__found")
