"""Packing tokenized documents into training sequences of fixed length.

Documents longer than a sequence are first cut into full ones.  The rest is
packed best-fit decreasing: the longest piece first, each into the open
sequence with the least room that still holds it.  A segment tree over the
room left finds that sequence.  Pieces are packed in blocks of
thousands.  They are dealt by hash to blocks, but with their token ids they are
too large to be moved, so each task packs its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm.storage import prepare_workers
from adpulse.llm.wordhash import BYTE_CODES, EXACT_CODES, text_slices, word_bounds, word_hashes

#: Words and ids that a Python worker keeps, and words that are encoded at once.
KEPT_WORDS, KEPT_IDS, ENCODED = 1 << 21, 1 << 24, 8192
SENTENCE_ENDS = ".,;:!?"
IS_END, IS_PLAIN = (np.isin(np.arange(256), list(chars.encode())) for chars in (SENTENCE_ENDS, ascii_letters + digits))
#: Documents that are packed together, and bytes of pieces if token ids come with them.
BLOCK_DOCS, BLOCK_BYTES = 20_000, 64 << 20


class WordIds:
    """Token ids of words, which are encoded once while they are kept.

    Words are known by their 64-bit hash, whose lowest bits are their place in
    a table of fixed size; a word drives out what was there before.  The
    tokenizer must drop white space and never join text across it, so that the
    ids of a text are those of its words.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        read = self.tokenizer.normalizer
        lower = read is not None and read.normalize_str(ascii_uppercase) == ascii_lowercase
        self.codes = BYTE_CODES if lower else EXACT_CODES
        cut = self.tokenizer.pre_tokenizer
        self.cuts_ends = cut is not None and all(
            len(cut.pre_tokenize_str(c + end)) == 2 for c in ascii_letters + digits for end in SENTENCE_ENDS)
        self.hashes, self.starts, self.counts = (np.zeros(KEPT_WORDS, kind) for kind in (np.uint64, np.int32, np.int32))
        self.ids, self.used = np.zeros(KEPT_WORDS, np.min_scalar_type(max(self.tokenizer.get_vocab().values(), default=0))), 0

    def _encode(self, words: list[bytes]) -> np.ndarray:
        """Add the ids of new words; returns how many each has."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        counts = np.array([len(x) for x in found], np.int64)
        end = self.used + int(counts.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(end - len(self.ids), len(self.ids) // 2), self.ids.dtype)])
        self.ids[self.used:end] = np.fromiter(chain.from_iterable(found), self.ids.dtype, end - self.used)
        self.used = end
        return counts

    def parts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Part words from the mark at their end if the tokenizer does so too; fewer different ones are left."""
        if not self.cuts_ends:
            return starts, ends, first
        marked = (ends - starts > 1) & IS_END[data[ends - 1]] & IS_PLAIN[data[ends - 2]]
        before = np.concatenate([[0], np.cumsum(1 + marked)])
        starts, ends, mark = np.repeat(starts, 1 + marked), np.repeat(ends, 1 + marked), before[1:][marked] - 1
        ends[mark - 1] -= 1
        starts[mark] = ends[mark - 1]
        return starts, ends, before[first]

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the place where each word's ids begin, with a last end."""
        if self.used > KEPT_IDS:
            self.hashes[:], self.used = 0, 0
        hashes = word_hashes(data, starts, ends, self.codes)
        slots = (hashes & np.uint64(KEPT_WORDS - 1)).astype(np.int64)
        first, counts = self.starts[slots].astype(np.int64), self.counts[slots].astype(np.int64)
        missing = np.flatnonzero(self.hashes[slots] != hashes)
        new, at, index = np.unique(hashes[missing], return_index=True, return_inverse=True)
        at = missing[at]
        for i in range(0, len(new), ENCODED):
            part = at[i:i + ENCODED]
            begin = self.used
            counts[part] = self._encode([data[a:b].tobytes() for a, b in zip(starts[part].tolist(), ends[part].tolist())])
            first[part] = begin + np.cumsum(counts[part]) - counts[part]
        self.hashes[slots[at]], self.starts[slots[at]], self.counts[slots[at]] = new, first[at], counts[at]
        first[missing], counts[missing] = first[at][index], counts[at][index]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[np.repeat(first - bounds[:-1], counts) + np.arange(bounds[-1])], bounds


@lru_cache(maxsize=2)
def known_words(path: str) -> WordIds:
    """The word ids that this Python worker has met so far, also in earlier tasks."""
    return WordIds(path)


def _pieces(path: str, length: int, end_id: int, with_ids: bool) -> Callable:
    """Token ids of each document and its end, cut at multiples of ``length``."""
    end, step = np.array([end_id], "<u4").tobytes(), 4 * length

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_words(path)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                take, out = [], {"start": [], "length": [], "ids_crc32": [], "doc_tokens": [], "ids": []}
                starts, ends, first = known.parts(data, *word_bounds(data, offsets))
                all_ids, bounds = known.of(data, starts, ends)
                for row, (a, b) in enumerate(zip(bounds[first[:-1]], bounds[first[1:]]), row):
                    ids = all_ids[a:b].astype("<u4").tobytes() + end
                    for at in range(0, len(ids), step):
                        part = ids[at:at + step]
                        take.append(row)
                        for k, v in zip(out, (at // 4, len(part) // 4, crc32(part), len(ids) // 4, part)):
                            out[k].append(v)
                columns = [batch.column("id").take(pa.array(take, pa.int64())), *(pa.array(out[k], pa.int64()) for k in list(out)[:4])]
                if with_ids:
                    sizes = np.cumsum([0, *out["length"]]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(sizes), pa.array(
                        np.frombuffer(b"".join(out["ids"]), "<i4"))))
                yield pa.RecordBatch.from_arrays(columns, ["id", *list(out)[:4 + with_ids]])
    return rows


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; ``lengths`` must not increase."""
    size = 1 << room.bit_length()
    tree, open_ = [0] * (2 * size), [[] for _ in range(room + 1)]  # sequences by the room left, and their number

    def change(left: int, by: int) -> None:
        at = left + size
        while at:
            tree[at] += by
            at >>= 1

    sequence, offset, count = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, need in enumerate(lengths.tolist()):
        at = need + size
        if not tree[at]:
            while at > 1 and (at & 1 or not tree[at + 1]):  # up until a right-hand neighbour has an open sequence
                at >>= 1
            at = at + 1 if at > 1 else 0
            while 0 < at < size:
                at = 2 * at if tree[2 * at] else 2 * at + 1
        if at:
            left = at - size
            sequence[i] = open_[left].pop()
            change(left, -1)
        else:
            left, sequence[i], count = room, count, count + 1
        offset[i] = room - left
        if left > need:
            open_[left - need].append(sequence[i])
            change(left - need, 1)
    return sequence, offset


def _placed(block: pa.Table, length: int, first: int) -> pa.Table:
    """Add places to the pieces of one block, which stay in their order."""
    order = pc.sort_indices(block, sort_keys=[
        ("length", "descending"), *((k, "ascending") for k in ("id", "start", "ids_crc32"))]).to_numpy()
    sequence, offset = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    sequence[order], offset[order] = best_fit(block["length"].to_numpy()[order], length)
    return block.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))


def _pack(length: int) -> Callable:
    """Places for the pieces of one block."""
    def rows(block: pa.Table) -> pa.Table:
        return _placed(block.drop_columns(["block"]), length, block["block"][0].as_py() << 32)
    return rows


def _with_ids(block: pa.Table, ids: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Add the token ids, which come as the number of pieces and their ids in a row."""
    at = 0
    for count, values in ids:
        rows = block.slice(at, count).combine_chunks()
        ends = np.cumsum([0, *rows["length"].to_pylist()]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
        yield from rows.add_column(rows.schema.get_field_index("sequence_id"), "ids", lists).to_batches()
        at += count


def _pack_in_task(pieces: Callable, length: int) -> Callable:
    """Pieces of a task's documents, with places in sequences of this task only.

    Until a block is full, its token ids are kept in the smallest type that holds them.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, size, first = [], [], 0, TaskContext.get().partitionId() << 40
        for batch in chain(pieces(batches), [None]):
            if batch is not None:
                values = batch.column("ids").flatten().to_numpy()
                ids.append((len(batch), values.astype(np.min_scalar_type(values.max(initial=0)))))
                held.append(batch.drop_columns(["ids"]))
                size += batch.nbytes
            if size >= BLOCK_BYTES or size and batch is None:
                block = _placed(pa.Table.from_batches(held), length, first)
                first = pc.max(block["sequence_id"]).as_py() + 1
                yield from _with_ids(block, ids)
                held, ids, size = [], [], 0
    return rows


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Place the token ids of all documents in sequences of ``length`` ids.

    Returns one row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence; with ``with_ids`` also the ``ids``.  Pieces
    fill a sequence from 0 without gaps; what is left at its end is padding.

    A null or empty text is the end id alone.  Null and repeated document ids
    are packed like others.  Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    placed = schema + ", sequence_id long, offset long"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = _pieces(tokenizer_path, length, end_id, with_ids)
    if with_ids:
        return texts.mapInArrow(_pack_in_task(pieces, length), placed).withColumnRenamed("id", id_col)
    blocks = max(1, -(-docs.count() // BLOCK_DOCS))
    return (texts.mapInArrow(pieces, schema).withColumn("block", F.pmod(F.xxhash64("id", "start"), F.lit(blocks)))
            .groupBy("block").applyInArrow(_pack(length), placed).withColumnRenamed("id", id_col))
