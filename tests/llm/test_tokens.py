"""Token ids, counts, shards and packed windows against the tokenizers library."""

from __future__ import annotations

import subprocess
import sys
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from customer_value.llm import byte_bpe, grammar_files, packing
from customer_value.llm.byte_bpe import ByteBpeEncoder, default_tokenizer
from customer_value.llm.token_counts import MergeCounter, count_tokens

from .corpus import ODD_TEXTS, documents, prose

TEXTS = [
    *ODD_TEXTS,
    "it's  two   spaces \n next　line <|endoftext|> x",
    "<|endoftext|><|endoftext|>",
    "a\x1c b \x85c \x00d",
    *[prose(s, 900) for s in range(6)],
    prose(7, 6000),
    prose(1, 900),
]


@pytest.fixture(scope="module")
def expected():
    library = Tokenizer.from_file(default_tokenizer())
    return [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def digest(ids) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_pieces_give_the_ids_of_whole_texts(expected):
    ids, counts = ByteBpeEncoder(default_tokenizer()).encode([t or "" for t in TEXTS])
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_long_pieces_do_not_pile_up(monkeypatch):
    """Texts without spaces: every paragraph is one piece, and none comes again."""
    monkeypatch.setattr(byte_bpe, "MAX_CHARACTERS", 20_000)
    library, encode, counts = Tokenizer.from_file(default_tokenizer()), ByteBpeEncoder(default_tokenizer()), MergeCounter(default_tokenizer())
    for seed in range(12):
        text = "".join(chr(0x4E00 + (seed * 7919 + i * i) % 5000) for i in range(3000))
        ids = library.encode(text, add_special_tokens=False).ids
        assert encode.encode([text])[0].tolist() == ids and counts.count(text) == len(ids)
        assert encode.characters <= 24_000 and not counts


def test_counts_equal_the_library(spark, expected):
    rows = count_tokens(documents(spark, TEXTS, extra=True), limit=100).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == {
        i: (len((t or "").encode()), len(x), len(x) > 100) for i, (t, x) in enumerate(zip(TEXTS, expected))
    }
    assert count_tokens(documents(spark, [])).count() == 0


def test_shards_return_every_id(spark, expected, tmp_path):
    path = str(tmp_path / "shards")
    grammar_files.write_token_shards(documents(spark, TEXTS), path, shard_tokens=3000)
    rows = sorted(grammar_files.read_token_shards(spark, path).collect())
    start = 0
    for row, ids in zip(rows, expected, strict=True):
        assert (row.start, row.n_tokens) == (start, len(ids) + 1)
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, grammar_files.END_ID]
        start += row.n_tokens


def test_one_document_is_decoded_from_its_own_stretch():
    draw = np.random.default_rng(1)
    documents_ids = [draw.integers(0, 5, n).astype(np.uint32) for n in (400, 1, 900, 50)]
    documents_ids.append(np.zeros(333, np.uint32))  # runs of one id
    counts = np.array([len(x) for x in documents_ids])
    shard = grammar_files.shard_row(0, 0, list(range(5)), np.concatenate(documents_ids), counts, 10)
    assert len(shard["rules"]) > 0
    for k, ids in enumerate(documents_ids):
        (got,) = grammar_files.decode_documents(shard, int(ids[-1]), k, k + 1)
        assert got.tolist() == ids.tolist()


def test_late_passes_look_only_at_places_that_can_still_change(monkeypatch):
    looked, find = [], grammar_files.frequent_pairs
    monkeypatch.setattr(grammar_files, "frequent_pairs", lambda a, *rest: looked.append(len(a)) or find(a, *rest))
    draw = np.random.default_rng(2)
    ids = draw.integers(0, 5000, 60_000).astype(np.uint32)  # nearly all pairs are rare
    ids[:6000] = np.tile(draw.integers(0, 5000, 60), 100)
    rules, sequence = grammar_files.compress(ids, 5001)
    assert grammar_files.expand(sequence, rules, 5001).tolist() == ids.tolist()
    assert len(sequence) < 54_200 and len(looked) > 2 and max(looked[1:]) < 10_000


def test_words_are_learnt_once_whatever_marks_follow():
    library, encode = Tokenizer.from_file(default_tokenizer()), ByteBpeEncoder(default_tokenizer())
    text = "a word, word. word word!? word), word') 12, 12 (word) größe, größe... größe"
    assert encode.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
    assert sorted(p for p in encode.pieces if p.startswith(("word", "größe", "12"))) == ["12", "größe", "word", "word')"]


def test_empty_table_gives_no_shards(spark, tmp_path):
    path = str(tmp_path / "none")
    grammar_files.write_token_shards(documents(spark, []), path)
    assert grammar_files.read_token_shards(spark, path).count() == 0


def test_packed_pieces_hold_every_id_once(spark, expected):
    packed = packing.pack_pieces(packing.token_pieces(documents(spark, TEXTS))).collect()
    by_document, by_sequence = {}, {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        by_document.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert by_document == {i: [*x, packing.END_ID] for i, x in enumerate(expected)}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= packing.WINDOW
    assert packing.pack_pieces(packing.token_pieces(documents(spark, []))).count() == 0


def test_packed_sequences_hold_the_token_ids(spark):
    table = documents(spark, [prose(1), None, prose(2, 3000)])
    want = {(r.doc_id, r.start): r.ids for r in packing.token_pieces(table).collect()}
    rows = corpus_pipeline.pack_sequences(spark, table, "").collect()
    assert {(r.doc_id, r.start): r.ids for r in rows} == want and len(rows) == len(want)


def test_plan_uses_the_histogram_up_with_little_padding():
    draw = np.random.default_rng(4)
    histogram = np.zeros(257, dtype=np.int64)
    np.add.at(histogram, np.minimum(256, draw.geometric(0.02, 20_000)), 1)
    histogram[256] = 0
    plan = packing.packing_plan(histogram, 256)
    used = np.zeros_like(histogram)
    for content, repeats in plan:
        assert sum(content) <= 256 and repeats > 0
        np.add.at(used, list(content), repeats)
    assert (used == histogram).all()
    windows = sum(n for _, n in plan)
    assert (histogram * np.arange(257)).sum() > 0.99 * 256 * windows


WORKER = """
from unittest import mock
import pyarrow as pa
from customer_value.llm import packing

def held():  # MB
    with open("/proc/self/smaps_rollup") as f:
        return next(int(line.split()[1]) for line in f if line.startswith("Private_Dirty")) / 1024

def batch():
    return pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["a text"])], names=["doc_id", "text"])

kept = []
def batches():
    values = [b"x" * (3000 + i % 2) for i in range(30_000)]
    kept.extend(values[::1000])  # without these, the system would get the rest back by itself
    del values
    yield batch()

with mock.patch.object(packing, "F"):  # the task alone, without Spark
    table = mock.Mock()
    packing.token_pieces(table)
task = table.select().mapInArrow.call_args.args[0]
list(task(iter([batch()])))
before = held()
list(task(batches()))
print(held() - before)
"""


@pytest.mark.skipif(sys.platform != "linux", reason="memory is read from /proc")
def test_a_worker_gives_back_what_its_task_has_freed():
    run = subprocess.run([sys.executable, "-c", WORKER], capture_output=True, text=True, check=True)
    assert float(run.stdout) < 30
