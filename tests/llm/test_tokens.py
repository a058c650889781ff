"""Token counts, token-id files and packed sequences against the tokenizer's own library."""

import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwright.llm import encoding, id_files, packing
from tickwright.llm.curve import hilbert_keys
from tickwright.llm.token_counts import token_count

PARTS = ["a", "B", "é", "É", "ß", " ", "  ", "\n", "'s", "'", "12", "٣", "中", "\u0301", "İ", "Σ", "<|endoftext|>", "#", "…", "\x1c", "\x85", "\u00a0", "😀", "ñ", "."]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    own = Tokenizer.from_file(tokenizer)
    return lambda text: own.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("slab", [200, encoding.SLAB_BYTES])
def test_ids_equal_the_librarys(name, slab, monkeypatch):
    monkeypatch.setattr(encoding, "SLAB_BYTES", slab)
    pick = random.Random(3)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 14))) for _ in range(2000)] + ["", None, "some plain words, and more! " * 40]
    coder = encoding.encoder(encoding.tokenizer_path(name))
    want = coder.encode_batch([t or "" for t in texts])
    assert [x.tolist() for x in coder.documents(pa.array(texts))] == [list(x) for x in want]
    assert coder.lengths(pa.array(texts)).tolist() == [len(x) for x in want]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_empty_texts_before_long_ones_keep_their_place(name, monkeypatch):
    monkeypatch.setattr(encoding, "SLAB_BYTES", 200)
    long = "some plain words, and more! " * 40
    texts = ["", None, long, "", long, None]
    coder = encoding.encoder(encoding.tokenizer_path(name))
    want = coder.encode_batch([t or "" for t in texts])
    assert [x.tolist() for x in coder.documents(pa.array(texts))] == [list(x) for x in want]
    assert coder.lengths(pa.array(texts)).tolist() == [len(x) for x in want]


def test_counts(odd_docs, tokenizer, ids_of):
    for row in odd_docs.select("text", token_count(F.col("text"), tokenizer).alias("n")).collect():
        assert row.n == len(ids_of(row.text))


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 32])
def test_packed_bits_round_trip(bits):
    ids = np.random.default_rng(1).integers(0, 2**bits, 1001, dtype=np.uint32)
    assert len(id_files.pack(ids, bits)) == -(-1001 * bits // 8)
    assert (id_files.unpack(id_files.pack(ids, bits), bits, 1001) == ids).all()


def test_random_access_within_a_file(monkeypatch):
    monkeypatch.setattr(id_files, "BLOCK", 100)
    sink, ids = io.BytesIO(), np.arange(1234, dtype=np.uint32)
    writer = id_files.IdWriter(sink, 17)
    for start in range(0, 1234, 77):
        writer.add(start, ids[start : start + 77])
    writer.close()
    reader = id_files.IdReader(pa.BufferReader(sink.getvalue()))
    for start, end in ((0, 0), (0, 1), (99, 101), (350, 1234)):
        assert (reader.ids(start, end) == ids[start:end]).all()


def test_stored_ids_round_trip(spark, odd_docs, empty_docs, tokenizer, ids_of, scratch):
    got = id_files.read_ids(id_files.write_ids(odd_docs, tokenizer, 2, folder=f"{scratch}/ids"), f"{scratch}/ids").orderBy("start").collect()
    rows = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    start = 0
    for r, g in zip(rows, got, strict=True):
        ids = [*ids_of(r.text), 2]
        assert tuple(g) == (r.doc_id, start, len(ids), crc(ids))
        start += len(ids)
    assert id_files.read_ids(id_files.write_ids(empty_docs, tokenizer, 2, folder=f"{scratch}/none"), f"{scratch}/none").count() == 0


def test_every_id_is_packed_once_without_padding(odd_docs, empty_docs, tokenizer, ids_of):
    pieces = packing.pack(odd_docs, tokenizer, 1, length=64).collect()
    texts = {r.doc_id: [*ids_of(r.text), 1] for r in odd_docs.collect()}
    for p in pieces:
        assert (p.doc_tokens, p.ids_crc32) == (len(texts[p.doc_id]), crc(texts[p.doc_id][p.start : p.start + p.length]))
    assert sum(p.length for p in pieces) == sum(len(texts[r.doc_id]) for r in odd_docs.collect())
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack(empty_docs, tokenizer, 1).count() == 0


def test_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("space", [" ", "\n", "\t "])
def test_long_texts_of_any_script_are_cut(tokenizer, monkeypatch, space):
    monkeypatch.setattr(encoding, "SLAB_BYTES", 4000)
    text = space.join(["Длинный", "текст,", "ohne", "中文", "ÿ"] * 800)
    coder = encoding.TextEncoder(tokenizer)
    assert max(len(x.encode()) for x in coder._pieces(text)) < 4000
    assert coder.lengths(pa.array([text])).tolist() == [len(coder.encode_batch([text])[0])]


def test_remembered_words_are_bounded_by_bytes(tokenizer, monkeypatch):
    monkeypatch.setattr(encoding, "KNOWN_BYTES", 100_000)
    coder, pick = encoding.TextEncoder(tokenizer), random.Random(4)
    for _ in range(12):
        words = ["".join(pick.choices("abcdef0123456789+/", k=9000)) for _ in range(5)]
        assert coder.lengths(pa.array([" ".join(words)])).tolist() == [sum(len(x) for x in coder.encode_batch(words))]
        assert coder._known[0].nbytes < 200_000 + 45_000
