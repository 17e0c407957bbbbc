"""Token ids, counts and packing against the tokenizer library, on made-up and odd texts."""

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyframe.llm import packing, token_count, word_encoder

FOLDER = os.environ["TOKENIZER_DIR"]


def odd_texts():
    draw = random.Random(2)
    parts = list("aZéß's't 0<|>\n\t İŉΣς́\x1c漢字😀²xX.%﷐") + ["<|endoftext|>", "  ", " the", "don't", "Hello, "]
    return ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(1500)] + [None, "", " ", "<|endoftext|>"]


def test_word_ids_equal_the_library():
    encoder = word_encoder.WordEncoder(os.path.join(FOLDER, "word_bpe_49k.json"))
    assert encoder.direct
    texts = odd_texts()
    ids, counts = encoder.encode(pa.array(texts))
    expected = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


@pytest.mark.parametrize("frequent", [0, 100, 300_000])
def test_token_counts_equal_the_library(spark, frequent):
    texts = odd_texts()
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in token_count.count_tokens(docs, frequent=frequent).collect())
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    expected = [
        (i // 2, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)
    ]
    assert found == sorted(expected)


def test_texts_are_cut_alike_beside_any_others():
    # Made-up chat markup.
    alone, beside = (token_count.pre_tokens(pa.array(texts)) for texts in (["Well, yes."], ["Well, yes.", "<|user|> Hi!"]))
    assert alone[0].as_py() == beside[0].as_py()
    assert "<|user|>" in beside[1].as_py()


def test_words_missing_from_the_vocabulary_are_an_error(spark, monkeypatch):
    whole = token_count.vocabulary
    monkeypatch.setattr(token_count, "vocabulary", lambda *args: whole(*args).where("word <> ' lost'"))
    docs = spark.createDataFrame([(1, "a word lost")], "doc_id long, text string")
    with pytest.raises(Exception, match="not in the vocabulary:  lost"):
        token_count.count_tokens(docs).collect()


def test_bins_hold_everything_once_and_are_few():
    draw = np.random.default_rng(0)
    for lengths in (draw.integers(1, 4097, 1500), draw.integers(1300, 2100, 400), np.full(9, 4096), np.array([], dtype=np.int64)):
        bins = packing.pack(lengths, 4096)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(0 < lengths[b].sum() <= 4096 for b in bins)
        assert len(bins) <= len(packing.best_fit(lengths, 4096))


@pytest.mark.parametrize("capacity,lengths", [(9, [5, 5, 5, 4, 4, 3, 3, 3, 2, 2]), (10, [5, 4, 4, 3, 2, 2])])
def test_trades_save_a_bin(capacity, lengths):
    lengths = np.array(lengths)
    fewest = -(-lengths.sum() // capacity)
    assert len(packing.best_fit(lengths, capacity)) == fewest + 1 and len(packing.pack(lengths, capacity)) == fewest


def test_items_above_half_a_bin_end_quickly():
    lengths = np.random.default_rng(1).integers(2049, 3000, 20_000)
    begun = time.monotonic()
    assert len(packing.pack(lengths, 4096)) == 20_000 and time.monotonic() - begun < 20


def test_packed_ids_round_trip(spark):
    texts = [*odd_texts()[:300], "word " * 9000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(docs).collect()
    library = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    documents, sequences = {}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(row.ids, dtype="<u4").tolist()
        assert row.length == len(ids) and row.start == len(documents.setdefault(row.doc_id, []))
        documents[row.doc_id] += ids
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert documents == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs).collect() == [] and token_count.count_tokens(docs).collect() == []
