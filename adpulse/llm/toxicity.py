"""Toxicity scores from a bidirectional gated recurrent network.

Each word enters as the sum of a word vector and of the vectors of its
five-byte grams, so that unseen forms of a known stem are recognized.
The vectors hold how much likelier the word or gram is in toxic texts, beside
a random code that tells words apart.
Gated recurrent units read every window of a text in both directions, and
attention pools their states into one value per window.  Windows overlap and
cover the whole text; a text scores as its worst window.

The network is trained with numpy on a bounded sample of labelled texts, in
one task, and sent to the tasks that score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from adpulse.llm.storage import prepare_workers
from adpulse.llm.wordhash import BASE, BYTE_CODES, LETTERS, mix, text_slices, word_bounds, word_hashes

WINDOW, STRIDE = 64, 48
#: Longer words are read in pieces of this many bytes.
PIECE = 24
GRAM = 5
WORD_ROWS, GRAM_ROWS, WIDTH, STATE = 1 << 16, 1 << 16, 4, 8
#: Training texts of each label, and the longest training text in characters.
TOXIC_SAMPLE, CLEAN_SAMPLE, LONGEST_SAMPLE = 1000, 3000, 20_000
#: Each epoch picks windows anew and passes over them; small samples take several passes, for ``LEAST_STEPS`` updates.
EPOCHS, LEAST_STEPS, BATCH, RATE = 4, 150, 256, 0.015
#: Log-odds of a word or gram count half if it is in so many texts, and less if in fewer; their scale in the tables.
FEW_TEXTS, ODDS_SCALE = 4, 0.3
#: Training texts enter with odds counted in the other parts of the sample, as new texts will.
PARTS = 3


def pieces(starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut words into pieces of at most ``PIECE`` bytes."""
    parts = -(-(ends - starts) // PIECE)
    before = np.concatenate([[0], np.cumsum(parts)])
    starts = np.repeat(starts, parts) + PIECE * (np.arange(before[-1]) - np.repeat(before[:-1], parts))
    return starts, np.minimum(starts + PIECE, np.repeat(ends, parts)), before[first]


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words as table rows: word row, gram rows (-1: none), and each word's index among them."""
    hashes, at, index = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[at, None], ends[at, None]
    place = starts + np.arange(-1, PIECE + 1)
    codes = np.where((place >= starts) & (place < ends), BYTE_CODES[data[np.clip(place, 0, len(data) - 1)]], 1)
    grams = np.zeros((len(at), PIECE + 3 - GRAM), np.uint64)
    for i in range(GRAM):
        grams = grams * np.uint64(BASE) + codes[:, i:i + grams.shape[1]]
    rows = (mix(grams) % np.uint64(GRAM_ROWS)).astype(np.int32)
    rows[np.arange(rows.shape[1]) > np.maximum(ends - starts + 2 - GRAM, 0)] = -1
    return (hashes % np.uint64(WORD_ROWS)).astype(np.int32), rows, index.astype(np.int32)


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all windows (-1 after a text's end), and each window's text."""
    sizes = np.diff(first)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.minimum(nth * STRIDE, np.maximum(sizes[text] - WINDOW, 0))
    place = begin[:, None] + np.arange(WINDOW)
    return np.where(place < sizes[text, None], first[text, None] + place, -1), text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the values (one line each) that belong to the same of ``size`` rows."""
    return np.stack([np.bincount(rows, v, size) for v in values.T], axis=1).astype(np.float32)


class Network:
    """Weights, window scores and gradients."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        part = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[-2]), shape).astype(np.float32)
        # words and grams are counted; the others are learned by gradient steps
        self.w = {
            "words": rng.normal(0, 0.3, (WORD_ROWS, WIDTH)).astype(np.float32),
            "grams": np.zeros((GRAM_ROWS + 1, WIDTH), np.float32),  # the last row stands for no gram
            "input": part(2, WIDTH, 3 * STATE), "bias": np.zeros((2, 3 * STATE), np.float32),
            "state": part(2, STATE, 3 * STATE),
            "attend": part(2 * STATE, 1)[:, 0], "out": part(2 * STATE, 1)[:, 0], "base": np.zeros(1, np.float32),
        }

    def vectors(self, words: np.ndarray, grams: np.ndarray) -> np.ndarray:
        total = self.w["words"][words]
        for column in grams.T:
            total += self.w["grams"][column]
        return np.tanh(total)

    def _read(self, way: int, gates: np.ndarray, index: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each word (first axis) of the windows, in reading order ``way``."""
        state_w, h = self.w["state"][way], np.zeros((index.shape[1], STATE), gates.dtype)
        states = np.empty((WINDOW, index.shape[1], STATE), gates.dtype)
        for t in range(WINDOW)[::-1 if way else 1]:
            there = (index[t] >= 0)[:, None]
            x, y = gates[index[t]], h @ state_w
            zr = sigmoid(x[:, :2 * STATE] + y[:, :2 * STATE])
            z, r = zr[:, :STATE], zr[:, STATE:]
            new = np.tanh(x[:, 2 * STATE:] + r * y[:, 2 * STATE:])
            if keep is not None:
                keep.append((t, there, h, z, r, new, y[:, 2 * STATE:]))
            after = new + z * (h - new)
            h = after if there.all() else np.where(there, after, h)
            states[t] = h
        return states

    def scores(self, vectors: np.ndarray, index: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log-odds of toxicity for windows (rows) of indexes into ``vectors``."""
        steps = ([], []) if keep is not None else (None, None)
        index = np.ascontiguousarray(index.T)
        states = [self._read(way, vectors @ self.w["input"][way] + self.w["bias"][way], index, steps[way])
                  for way in (0, 1)]
        parts = np.split(self.w["attend"], 2)
        weight = np.where(index >= 0, states[0] @ parts[0] + states[1] @ parts[1], -np.inf)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.concatenate([np.matmul(weight.T[:, None], s.transpose(1, 0, 2))[:, 0] for s in states], axis=1)
        if keep is not None:
            keep.update(steps=steps, states=np.concatenate(states, axis=2), weight=weight, pooled=pooled, index=index)
        return pooled @ self.w["out"] + self.w["base"]

    def gradients(self, vectors: np.ndarray, index: np.ndarray, labels: np.ndarray) -> dict:
        """Gradients of the mean log loss over windows."""
        kept: dict = {}
        error = ((sigmoid(self.scores(vectors, index, kept)) - labels) / len(labels)).astype(np.float32)
        states, weight, pooled, index = (kept[k] for k in ("states", "weight", "pooled", "index"))
        g = {"out": error @ pooled, "base": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.w["out"]
        d_weight = weight * ((states - pooled) * d_pooled).sum(axis=2)
        g["attend"] = np.tensordot(d_weight, states, 2)
        d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * self.w["attend"]
        g["state"], g["input"], g["bias"] = (np.zeros_like(self.w[k]) for k in ("state", "input", "bias"))
        for way in (0, 1):
            state_w, d_steps = self.w["state"][way], np.empty((WINDOW, index.shape[1], 3 * STATE), np.float32)
            d_h = np.zeros((index.shape[1], STATE), np.float32)
            for t, there, h, z, r, new, y in reversed(kept["steps"][way]):
                d_h = d_h + d_states[t, :, way * STATE:(way + 1) * STATE]
                d_next = d_h * there
                d_new = d_next * (1 - z) * (1 - new ** 2)
                d_z, d_r = d_next * (h - new) * z * (1 - z), d_new * y * r * (1 - r)
                d_y = np.concatenate([d_z, d_r, d_new * r], axis=1)
                g["state"][way] += h.T @ d_y
                d_steps[t] = np.concatenate([d_z, d_r, d_new], axis=1)
                d_h = d_h * ~there + d_next * z + d_y @ state_w.T
            d_gates = summed(index[index >= 0], d_steps[index >= 0], len(vectors))
            g["input"][way], g["bias"][way] = vectors.T @ d_gates, d_gates.sum(axis=0)
        return g


def distinct(text: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The distinct pairs of a text and one of ``size`` table rows, as two lines."""
    return np.stack(np.divmod(np.unique(text.astype(np.int64) * size + rows), size)).astype(np.int32)


def log_odds(with_it: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How much likelier each table row is in toxic texts than in others, as a smoothed logarithm.

    ``with_it`` counts the toxic texts (first line) and the others that have each row.
    """
    share = [(c + 0.5) / (n + 1) for c, n in zip(with_it, (labels.sum(), (1 - labels).sum()))]
    total = with_it[0] + with_it[1]
    return (np.log(share[0] / share[1]) * total / (total + FEW_TEXTS)).astype(np.float32)


def used_only(vectors: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors that some windows use, and the windows as indexes into these."""
    used, local = np.unique(index, return_inverse=True)
    return vectors[used[used >= 0]], local.reshape(index.shape) - (used[0] < 0)


def train(texts: list[str], labels: np.ndarray, seed: int = 7) -> Network:
    """Fit the network to labelled texts.

    Only texts are labelled, so each epoch learns from the window of a text
    that scores highest at the time, and from one other window of clean texts.
    """
    net, rng = Network(seed), np.random.default_rng(seed)
    part_of, parts = rng.integers(0, PARTS, len(texts)), []
    # texts with each table row, by part of the sample and by label (toxic first)
    seen_words, seen_grams = (np.zeros((PARTS, 2, size), np.int64) for size in (WORD_ROWS, GRAM_ROWS))
    for at, data, offsets in text_slices(pc.utf8_lower(pa.array(texts, pa.string()))):
        starts, ends, first = pieces(*word_bounds(data, offsets, LETTERS))
        if len(starts):
            words, grams, index = word_features(data, starts, ends)
            place, text = windows(first)
            parts.append((words, grams, np.where(place >= 0, index[place], -1), text + at))
            of, word = distinct(np.repeat(np.arange(len(first) - 1), np.diff(first)), index, len(words))
            there = grams[word] >= 0
            for seen, (who, row) in ((seen_words, distinct(of + at, words[word], WORD_ROWS)),
                                     (seen_grams, distinct(np.repeat(of + at, there.sum(axis=1)), grams[word][there], GRAM_ROWS))):
                np.add.at(seen, (part_of[who], np.where(labels[who] > 0, 0, 1), row), 1)
    if not parts or not 0 < labels.sum() < len(labels):
        net.w["base"][:] = 10 * (2 * labels.mean() - 1) if len(labels) else -10
        net.w["out"][:] = 0
        return net
    shift = np.cumsum([0, *(len(p[0]) for p in parts)])
    words, grams = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    index = np.concatenate([np.where(p[2] >= 0, p[2] + s, -1).astype(np.int32) for p, s in zip(parts, shift)])
    text = np.concatenate([p[3] for p in parts])

    vectors = []
    for part in range(PARTS + 1):  # the last time over the whole sample, for new texts
        known_words, known_grams = (seen[np.arange(PARTS) != part].sum(axis=0) for seen in (seen_words, seen_grams))
        net.w["words"][:, 0] = ODDS_SCALE * log_odds(known_words, labels)
        net.w["grams"][:-1, 1] = ODDS_SCALE * log_odds(known_grams, labels)
        if part < PARTS:
            vectors.append(net.vectors(words, grams))
    vectors = np.concatenate(vectors)
    index = np.where(index >= 0, index + len(words) * part_of[text][:, None], -1).astype(np.int32)
    del parts, words, grams, seen_words, seen_grams, known_words, known_grams

    learned = [k for k in net.w if k not in ("words", "grams")]
    mean, square = ({k: np.zeros_like(net.w[k]) for k in learned} for _ in "ab")
    step, passes = 0, -(-LEAST_STEPS * BATCH // (EPOCHS * len(texts)))
    for epoch in range(EPOCHS):
        if epoch:
            now = np.concatenate([net.scores(*used_only(vectors, index[i:i + 1024])) for i in range(0, len(index), 1024)])
        else:
            now = np.where(index >= 0, vectors[:, :2].sum(axis=1)[index], 0).max(axis=1)
        order = np.lexsort((now, text))
        worst = order[np.flatnonzero(np.diff(text[order], append=-1))]
        other = rng.permutation(len(text))
        other = other[np.unique(text[other], return_index=True)[1]]
        chosen = np.concatenate([worst, other[labels[text[other]] == 0]])
        chosen = np.concatenate([rng.permutation(chosen) for _ in range(passes)])
        for i in range(0, len(chosen), BATCH):
            batch = chosen[i:i + BATCH]
            g, step = net.gradients(*used_only(vectors, index[batch]), labels[text[batch]]), step + 1
            for k in learned:
                mean[k] += 0.1 * (g[k] - mean[k])
                square[k] += 0.01 * (g[k] * g[k] - square[k])
                rate = RATE * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                net.w[k] -= rate * mean[k] / (np.sqrt(square[k]) + 1e-6)
    return net


def _scorer(net: Network, text_col: str, score_col: str) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(len(batch))
            for at, data, offsets in text_slices(pc.utf8_lower(batch.column(text_col))):
                starts, ends, first = pieces(*word_bounds(data, offsets, LETTERS))
                if not len(starts):
                    continue
                words, grams, index = word_features(data, starts, ends)
                vectors = np.concatenate([net.vectors(words[i:i + 20_000], grams[i:i + 20_000])
                                          for i in range(0, len(words), 20_000)])
                place, text = windows(first)
                for i in range(0, len(place), 2048):
                    part = place[i:i + 2048]
                    odds = net.scores(vectors, np.where(part >= 0, index[part], -1))
                    np.maximum.at(scores, at + text[i:i + 2048], sigmoid(odds.astype(np.float64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score_col])
    return rows


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A repeatable sample of labelled texts, at most ``TOXIC_SAMPLE`` and ``CLEAN_SAMPLE`` of them.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic.  Rows without a
    label or text, and texts over ``LONGEST_SAMPLE`` characters, are left out.
    """
    draws = [labels.where(F.col("toxic") == label).select("doc_id", "toxic")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
             for label, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))]
    return (docs.select("doc_id", "text").join(F.broadcast(draws[0].union(draws[1])), "doc_id")
            .where(F.length("text") <= LONGEST_SAMPLE).select("doc_id", "text", F.col("toxic").cast("long").alias("toxic")))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on all rows of a sample; one row for each weight array of the network."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("toxic", pa.int64())])
    sample = pa.Table.from_batches([b.cast(schema) for b in batches], schema)
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending"), ("toxic", "ascending")])
    net = train(sample["text"].to_pylist(), sample["toxic"].to_numpy())
    yield pa.RecordBatch.from_arrays([
        pa.array(list(net.w)), pa.array([list(w.shape) for w in net.w.values()], pa.list_(pa.int64())),
        pa.array([w.astype(np.float32).tobytes() for w in net.w.values()], pa.binary())], ["name", "shape", "weights"])


def train_on_cluster(sample: DataFrame) -> Network:
    """Train on a sample from ``training_sample`` in one task; only the weights, about 2 MB, reach the driver."""
    prepare_workers(sample.sparkSession)
    rows = sample.repartition(1).mapInArrow(_fit, "name string, shape array<long>, weights binary").collect()
    if not rows:  # an empty sample may have no task at all
        return train([], np.zeros(0, np.int64))
    net = Network()
    net.w = {r["name"]: np.frombuffer(bytes(r["weights"]), np.float32).reshape(r["shape"]) for r in rows}
    return net


def toxicity_scores(docs: DataFrame, net: Network, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add ``score_col`` to every row: 0 to 1, higher if toxicity is likelier.

    Whole texts are read.  Null texts and texts without words score 0.  Other
    columns pass unchanged, but one named ``score_col`` is replaced.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.drop(score_col)
    return docs.mapInArrow(_scorer(net, text_col, score_col), StructType([*docs.schema, StructField(score_col, DoubleType())]))
