"""Tokenizer operators against the public libraries."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from splitledger.llm import piece_bpe, token_files
from splitledger.llm.queries import tokenizer_path
from splitledger.session import run_dir

# Made-up texts that the vocabularies treat in unlike ways.
ODD_TEXTS = ["", " ", "a", "  a b ", "a\nb\n\n c", "\t x\r\n", "é ñ ß", "漢字 🙂", "<s> </s> <0x0A>", "▁a ▁", "a\x00b", "it's ½ ² 3.14!!",
             "'ll 'S _x_", "a" * 3000, " " * 999, "ab" * 700]


def random_texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("aaeethoun  \n\tñé漢🙂▁.,!<0x>A'½\r{};", k=rng.randint(0, 60))) for _ in range(n)]


def test_backtracking_equals_the_library():
    path = tokenizer_path("piece_bpe_32k.model")
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), piece_bpe.load_vocabulary(path)
    encoder = piece_bpe.PieceEncoder(vocabulary)
    for text in ODD_TEXTS + random_texts(1500, 1):
        ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
        assert ids == library.encode(text), text
        assert piece_bpe.decode_ids(vocabulary.texts, ids) == library.decode(ids), text


def test_columns_round_trip(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    rows = [(i, t, i) for i, t in enumerate([*ODD_TEXTS, None, "a"])]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    out = piece_bpe.decode_pieces(piece_bpe.encode_pieces(df, path), path).collect()
    assert len(out) == len(rows)
    assert all(r.decoded == (rows[r.doc_id][1] or "").replace("▁", " ") for r in out)
    assert piece_bpe.encode_pieces(df.limit(0), path).count() == 0


@pytest.mark.parametrize("ids", [[], [5], [7] * 600, list(range(1000)), [0, 2**32 - 1] * 300, [3] * 255 + [2**31]])
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert np.array_equal(token_files.unpack(token_files.pack(ids), len(ids)), ids)


def test_token_files_equal_the_library(spark, monkeypatch):
    monkeypatch.setattr(token_files, "CHUNK_IDS", 50)
    path = tokenizer_path("byte_bpe_50k.json")
    texts = dict(enumerate([*ODD_TEXTS, *random_texts(200, 2), None, "<|endoftext|> b"]))
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, shard string").repartition(5)
    folder = run_dir(spark, "token-files-test")
    token_files.write_token_files(df, folder, path, end_id=2)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    library, start = Tokenizer.from_file(path), 0
    for i in sorted(texts):
        want = np.array([*library.encode(texts[i] or "", add_special_tokens=False).ids, 2], np.uint32).tobytes()
        assert (got[i].start, zlib.crc32(got[i].ids)) == (start, zlib.crc32(want))
        start += len(want) // 4
    assert len(got) == len(texts)


def test_no_documents_give_no_chunks(spark):
    folder = os.path.join(run_dir(spark, "token-files-test"), "empty")
    df = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(df, folder, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    assert token_files.read_token_files(spark, folder).count() == 0
