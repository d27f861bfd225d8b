"""Token files and pieces against the tokenizers' own libraries."""

from __future__ import annotations

import os
import random
import struct
import time
import zlib
from pathlib import Path

import numpy as np
import pytest
from corpus_rows import by_id, documents, texts

from tracefold.llm import rans
from tracefold.llm.sentence_pieces import Pieces, encode_documents
from tracefold.llm.token_files import read_token_files, write_token_files


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("n", [1, 2047, 2049, 70_000, 600_000])
def test_packed_ids_return(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.4, n), 50_000)
    frame = rans.pack(ids)
    assert (rans.unpack(frame) == ids).all()
    frame["checksums"][3] ^= 1
    with pytest.raises(ValueError):
        rans.unpack(frame)


def test_token_files_hold_all_documents_in_order(spark, scratch_dir):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = [*texts(), "Split at <|endoftext|> here", "a, b<|endoftext|>c.  <|endoftext|> \n", "<|endoftext|>"]
    write_token_files(documents(spark, rows), f"{scratch_dir}/ids", tokenizer("byte_bpe_50k.json"))
    got, start = by_id(read_token_files(spark, f"{scratch_dir}/ids")), 0
    for i, text in enumerate(rows):
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 2]
        row = got.pop(3 * i)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert not got


def test_no_documents_give_no_tokens(spark, scratch_dir):
    write_token_files(documents(spark, []), f"{scratch_dir}/none", tokenizer("byte_bpe_50k.json"))
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_pieces_equal_the_librarys(spark):
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    got = by_id(encode_documents(documents(spark), tokenizer("piece_bpe_32k.model")))
    for i, text in enumerate(texts()):
        assert got[3 * i].pieces == own.encode(text or "")
        assert got[3 * i].round_trip == ("▁" not in (text or ""))


def test_texts_without_spaces_have_the_librarys_pieces_and_are_fast():
    import sentencepiece

    rng = random.Random(5)
    file = tokenizer("piece_bpe_32k.model")
    own, pieces = sentencepiece.SentencePieceProcessor(model_file=file), Pieces(Path(file).read_bytes())
    signs = ["".join(chr(rng.randint(0x4E00, 0x5500)) for _ in range(1000)) for _ in range(10)]
    letters = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(200, 900))) for _ in range(20)]
    repeated = ["a" * 2000, "=" * 1001, "ab" * 700, "é🙂" * 400]
    for texts in (signs, letters, repeated):
        began = time.monotonic()
        ids, counts = pieces.encode([f" {t}" for t in texts] if pieces.dummy_prefix else texts)
        took = time.monotonic() - began
        want = [own.encode(t) for t in texts]
        assert counts.tolist() == [len(w) for w in want]
        assert ids.tolist() == [i for w in want for i in w]
        # One character at a time, these took 8 seconds.
        assert texts is not signs or took < 3
