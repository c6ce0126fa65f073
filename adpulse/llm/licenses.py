"""Finding license notices in documents.

Runs of words of every known notice are hashed, and winnowing keeps the lowest
hash of each few neighbours.  An index from these fingerprints to notices picks
candidates in a document; aligning the words of both, within a band around the
match, then tells how much of the notice is there and where.

Full license texts are too long to align.  Their longer runs of words are rare
elsewhere, so those that a document shares, at about the same distance, tell.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from importlib.resources import files

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import prepare_workers
from adpulse.llm.wordhash import BASE, LETTERS, mix, text_slices, word_bounds, word_hashes

#: Notices and full license texts by name.  What is in double braces tells licenses apart and must be there word for word.
TEMPLATES = json.loads(files("adpulse.llm").joinpath("licenses.json").read_text("utf-8"))
NOTICES, TEXTS = TEMPLATES["notices"], TEMPLATES["texts"]
#: Words in a hashed run, and neighbouring runs of which one is kept: RUN + NEAR - 1 equal words always share a fingerprint.
RUN, NEAR = 2, 2
#: Words that may be added or missing before a match is lost.
BAND = 6
#: Words in a run of a full text, and words that may be added or missing at one place in it.
TEXT_RUN, DRIFT = 5, 100


def winnowed(words: np.ndarray) -> np.ndarray:
    """Positions of the runs whose hash is the lowest of ``NEAR`` neighbours."""
    if len(words) < RUN:
        return np.zeros(0, np.int64)
    runs = run_hashes(words)
    if len(runs) < NEAR:
        return np.array([runs.argmin()])
    return np.unique(sliding_window_view(runs, NEAR).argmin(axis=1) + np.arange(len(runs) - NEAR + 1))


def run_hashes(words: np.ndarray, run: int = RUN) -> np.ndarray:
    runs = np.zeros(max(0, len(words) - run + 1), np.uint64)
    for i in range(run):
        runs = runs * np.uint64(BASE) + words[i:i + len(runs)]
    return mix(runs)


def align(notice: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Most words in common, in order, and the span they take (last excluded).

    Word i of the notice is only compared with words within ``BAND`` of i + shift.
    """
    nothing = (0, 0, 0)  # words in common, minus the start, minus the end: the best has the shortest span
    above: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(notice):
        row: dict[int, tuple[int, int, int]] = {}
        left = nothing
        for j in range(max(0, i + shift - BAND), min(len(words), i + shift + BAND + 1)):
            best = max(left, above.get(j, nothing))
            if words[j] == word:
                count, start, _ = above.get(j - 1, nothing)
                best = max(best, (count + 1, start if count else j, -(j + 1)))
            row[j] = left = best
        above = row
    count, start, end = max(above.values(), default=nothing)
    return count, start, -end


def hashed(text: str) -> np.ndarray:
    _, data, offsets = next(text_slices(pa.array([text])))
    starts, ends, _ = word_bounds(data, offsets, LETTERS)
    return word_hashes(data, starts, ends)


def exact_parts(text: str) -> list[np.ndarray]:
    """The words of each part in double braces."""
    return [hashed(part) for part in re.findall(r"\{\{(.*?)\}\}", text, re.S)]


def holds(words: np.ndarray, part: np.ndarray) -> bool:
    """Are the words of ``part`` there, one after another?"""
    return len(words) >= len(part) and bool((sliding_window_view(words, len(part)) == part).all(axis=1).any())


def covered(text: np.ndarray, words: np.ndarray, places: np.ndarray, shifts: np.ndarray) -> tuple[int, int, int]:
    """Words of ``text`` that are there, and the span they take, from the shifts at some of its places."""
    order = np.argsort(places, kind="stable")
    places, shifts = places[order], shifts[order]
    at, there, start, end = np.arange(len(text)), np.zeros(len(text), bool), len(words), 0
    after = np.searchsorted(places, at)
    for near in (np.maximum(after - 1, 0), np.minimum(after, len(places) - 1)):
        spot = at + shifts[near]
        same = (spot >= 0) & (spot < len(words)) & (words[np.clip(spot, 0, len(words) - 1)] == text)
        same &= np.append(same[1:], False) | np.append(False, same[:-1])  # single words can agree by chance
        there |= same
        if same.any():
            start, end = min(start, int(spot[same].min())), max(end, int(spot[same].max()) + 1)
    return int(there.sum()), start, end


class FullTexts:
    """Finds whole license texts; of those that overlap, the one with the most words there."""

    def __init__(self, texts: Mapping[str, str], least: float) -> None:
        self.least, self.index = least, defaultdict(list)
        self.known = {name: (hashed(text), exact_parts(text)) for name, text in texts.items()}
        for name, text in texts.items():
            runs, places, times = np.unique(run_hashes(hashed(text), TEXT_RUN), return_index=True, return_counts=True)
            for run, place in zip(runs[times == 1].tolist(), places[times == 1].tolist()):
                self.index[run].append((name, place))
        self.prints = np.array(sorted(self.index), np.uint64)

    def find(self, words: np.ndarray, first: np.ndarray) -> dict[int, list[tuple[str, float, int, int]]]:
        """By row: name, coverage, first word and the word after the last."""
        runs = run_hashes(words, TEXT_RUN)
        if not len(runs) or not len(self.prints):
            return {}
        hits = np.flatnonzero(self.prints[np.searchsorted(self.prints, runs) % len(self.prints)] == runs)
        rows = np.searchsorted(first, hits, side="right") - 1
        shared = defaultdict(list)
        for at, row in zip(hits.tolist(), rows.tolist()):
            if at + TEXT_RUN <= first[row + 1]:
                for name, place in self.index[int(runs[at])]:
                    shared[row, name].append((at - place, place))
        found = defaultdict(list)
        for (row, name), places in shared.items():
            text, exact = self.known[name]
            size = len(text)
            if len(places) < self.least * size / (2 * TEXT_RUN):
                continue
            shift, place = np.array(sorted(places)).T
            for part in np.split(np.arange(len(shift)), np.flatnonzero(np.diff(shift) > min(DRIFT, size // 2)) + 1):
                count, start, end = covered(text, words[first[row]:first[row + 1]], place[part], shift[part] - first[row])
                start, end = start + int(first[row]), end + int(first[row])
                if count >= self.least * size and all(holds(words[start:end], words_of) for words_of in exact):
                    found[row].append((count, count / size, name, start, end))
        kept = defaultdict(list)
        for row, finds in found.items():
            for _, coverage, name, start, end in sorted(finds, reverse=True):
                if all(end <= a or start >= b for *_, a, b in kept[row]):
                    kept[row].append((name, coverage, start, end))
        return kept


def _scan(notices: Mapping[str, str], texts: Mapping[str, str], least: float) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, index = {}, defaultdict(list)
        exact = {name: exact_parts(text) for name, text in notices.items()}
        for name, text in notices.items():
            known[name] = words = hashed(text)
            # a part that must be there is enough to find the notice by
            part = next((x for x in exact[name] if len(x) >= RUN), None)
            places = winnowed(words) if part is None else np.flatnonzero(
                (sliding_window_view(words, len(part)) == part).all(axis=1))[:1]
            for at in places.tolist():
                index[int(run_hashes(words)[at])].append((name, at))
        prints, full_texts = np.array(sorted(index), np.uint64), FullTexts(texts, least)
        for batch in batches:
            out = {"row": [], "notice": [], "coverage": [], "start": [], "end": []}
            for first_row, data, offsets in text_slices(batch.column("text")):
                starts, ends, first = word_bounds(data, offsets, LETTERS)
                words = word_hashes(data, starts, ends)
                if len(words) < RUN:
                    continue
                runs = run_hashes(words)
                hits = np.flatnonzero(prints[np.searchsorted(prints, runs) % len(prints)] == runs)
                rows_of = np.searchsorted(first, hits, side="right") - 1
                found = defaultdict(set)
                for at, row in zip(hits.tolist(), rows_of.tolist()):
                    for name, place in index[int(runs[at])]:
                        found[row, name].add(at - place)
                full = full_texts.find(words, first)
                finds = [(row, *find) for row, those in full.items() for find in those]
                for (row, name), shifts in sorted(found.items()):
                    lo, hi, notice, done = first[row], first[row + 1], known[name], -1
                    for shift in sorted(shifts):
                        begin = max(lo, shift - BAND)
                        part = words[begin:min(hi, shift + len(notice) + BAND)]
                        count, start, end = align(notice, part, shift - begin)
                        if count < least * len(notice) or begin + start < done or not all(
                                holds(part[start:end], words_of) for words_of in exact[name]):
                            continue
                        done = begin + end
                        if not any(a <= begin + start and done <= b for *_, a, b in full.get(row, ())):
                            finds.append((row, name, count / len(notice), begin + start, done))
                for row, name, coverage, start, end in sorted(finds):
                    here = offsets[row]
                    char = lambda byte: len(bytes(data[here:byte]).decode())
                    for k, v in zip(out, (first_row + row, name, coverage, char(starts[start]), char(ends[end - 1]))):
                        out[k].append(v)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(out["row"], pa.int64())), pa.array(out["notice"], pa.string()),
                 pa.array(out["coverage"], pa.float64()), pa.array(out["start"], pa.int64()), pa.array(out["end"], pa.int64())],
                ["id", "notice", "coverage", "start", "end"])
    return rows


def license_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES, texts: Mapping[str, str] = TEXTS, least: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find notices and full license texts of which at least the share ``least`` of the words is present, in order.

    Returns one row per find: the document's id, ``notice``, ``coverage`` (share
    of its words found) and the characters from ``start`` up to ``end``.  Case
    and punctuation don't matter.  Parts of a notice in double braces, such as a
    name or a version, must be there word for word.  A notice that repeats in a text is found each
    time, but not inside a full text.  Both come from ``licenses.json``; pass
    mappings with more entries to find others.  Null and empty texts have no rows.  Ids are passed through, null and
    repeated ones too; other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_scan(dict(notices), dict(texts), least), f"id {kind}, notice string, coverage double, start long, end long")
            .withColumnRenamed("id", id_col))
