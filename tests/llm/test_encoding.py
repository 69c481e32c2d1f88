"""Token and piece ids against the libraries whose files they come from."""

import random
import time

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from veldcast.llm import packing, sentencepieces, tokencount
from veldcast.llm.encoding import ByteLevelEncoder

ODD = [None, "", " ", "a", "  two  spaces ", "x <|endoftext|> y", "é" * 700, "日本語 text\n\n" * 60, "a" * 900, "🙂 ok\t\r\n" * 80, "I'll 12 34'" * 90, "▁a <s>"]


def test_chunks_splice_to_the_ids_of_whole_texts(tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library, rng = Tokenizer.from_file(path), random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(rng.choices("ab 1\n.é<'", k=700)) for _ in range(40)]
    for chunk, overlap in ((64, 8), (300, 40), (65_536, 256)):
        ours = ByteLevelEncoder(path, chunk, overlap)
        for text in texts:
            assert ours.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_very_long_texts_keep_their_ids_and_take_seconds(tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library, ours = Tokenizer.from_file(path), ByteLevelEncoder(path)
    words = "永和九年歲在癸丑暮春之初"
    texts = [
        "a" + " " * 2_000_000 + "b c",
        " " * 20_000 + "<|endoftext|>" + "\n" * 20_000 + " x" + "\t" * 17_000,
        (words + "，") * 160_000,
        words * 6_000,
    ]
    for text in texts:
        begun = time.monotonic()
        ids = ours.encode(text)
        assert time.monotonic() - begun < 20
        assert np.array_equal(ids, library.encode(text, add_special_tokens=False).ids)


def test_token_counts(corpus_of, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    rows = tokencount.count_tokens(corpus_of(ODD), path, limit=50).collect()
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD)}
    assert {r.doc_id: r.n_tokens for r in rows} == expected
    assert all(r.over_limit == (r.n_tokens > 50) and r.n_bytes == len((ODD[r.doc_id] or "").encode()) for r in rows)
    assert tokencount.count_tokens(corpus_of(ODD).limit(0), path).count() == 0


def test_pieces_equal_the_library(corpus_of, tokenizers_dir):
    path = f"{tokenizers_dir}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in sentencepieces.encode_pieces(corpus_of(ODD), path).collect():
        ids = library.encode(ODD[row.doc_id] or "")
        assert row.ids == ",".join(map(str, ids)) and row.n_tokens == len(ids) and row.decoded == library.decode(ids)


def test_every_token_is_packed_once(corpus_of, tokenizers_dir):
    rows = packing.pack_documents(corpus_of(ODD * 9), f"{tokenizers_dir}/byte_bpe_50k.json").toPandas()
    for _, pieces in rows.sort_values("start").groupby("doc_id"):
        assert (pieces["start"] == np.r_[0, pieces["length"].cumsum()[:-1]]).all()
        assert pieces["length"].sum() == pieces["doc_tokens"].iloc[0]
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert (pieces["offset"] == np.r_[0, pieces["length"].cumsum()[:-1]]).all() and pieces["length"].sum() <= 1024
    part_filled = rows.groupby("sequence_id").agg({"length": "sum", "tier": "first"}).query("length < tier")
    assert len(part_filled) <= corpus_of(ODD * 9).rdd.getNumPartitions()


def test_packing_keeps_only_the_tokens_that_wait():
    packer = packing.TierPacker(0)
    packer.add(1, np.arange(50_000, dtype=np.uint32))
    ids = packer.waiting[0][4]
    assert len(ids) == 50_000 % 1024 and ids.base is None


def test_packing_keeps_every_digit_of_ids(spark, tokenizers_dir):
    docs = spark.createDataFrame([(2**60 + 1, "one"), (None, "two")], "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(docs, f"{tokenizers_dir}/byte_bpe_50k.json").collect()
    assert {r.doc_id for r in rows} == {2**60 + 1, None}
