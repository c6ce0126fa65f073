import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from adpulse.llm.packing import KEPT_WORDS, WordIds, best_fit, pack


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(df, path, length):
    """Ids, cuts and places against encoding every text at once."""
    tokenizer = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] for r in df.select("doc_id", "text").collect()}
    rows = pack(df, path, length=length, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["ids_crc32"] == crc32(np.array(r["ids"], "<u4").tobytes())
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for p in sorted(pieces[i], key=lambda p: p["start"]) for x in p["ids"]] == ids
        assert all(p["doc_tokens"] == len(ids) for p in pieces[i])
    for places in sequences.values():
        ends = [0]
        for offset, n in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + n)
        assert ends[-1] <= length
    return len(sequences), sum(r["length"] for r in rows)


def test_odd_texts(spark, path):
    texts = [None, "", " ", "Don't  stop me\u0085now \x1c x", "á ́b <|endoftext|> 12345", "word " * 5000, "ΟΔΟΣ ß İ"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    check(df, path, 64)
    assert pack(df.limit(0), path).count() == 0


def test_token_ids_stay_in_their_task(spark, path):
    df = spark.range(0, 300, 1, 3).selectExpr("id AS doc_id", "repeat('word ', cast(id AS INT)) AS text")
    check(df, path, 64)
    assert "Exchange" not in pack(df, path, with_ids=True)._jdf.queryExecution().executedPlan().toString()


def test_word_table_is_compact(path):
    known = WordIds(path)
    tables = (known.hashes, known.starts, known.counts, known.ids)
    assert sum(t.nbytes for t in tables) <= 18 * KEPT_WORDS


def test_sample_documents_leave_little_padding(spark, data_dir, path):
    count, ids = check(spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")), path, 2048)
    assert count <= 1.01 * ids / 2048 + 1


def test_best_fit_takes_the_tightest_sequence():
    rng = np.random.default_rng(3)
    lengths = np.sort(rng.integers(1, 101, 500))[::-1]
    sequence, offset = best_fit(lengths, 100)
    room = []
    for n, s, at in zip(lengths, sequence, offset):
        fits = [r for r in room if r >= n]
        if fits:
            assert room[s] == min(fits)
        else:
            assert s == len(room)
            room.append(100)
        assert at == 100 - room[s]
        room[s] -= n
