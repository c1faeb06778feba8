"""Token alignment against a plain merge of token ends."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from splitledger.llm.byte_bpe import load_encoder
from splitledger.llm.token_alignment import align_tokens, common_ends, merge_cuts, rate_links

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["Two tokenizers, one text.", "naïve Straße \U0001f600 漢字", None, "", " ", "a", "text with ▁ inside", "<0x41> <|endoftext|> </s>",
         "Two tokenizers, one text.", "lines\n\n\tand   gaps  ", "word " * 3000]


@pytest.mark.parametrize("work", [1, 2, 7, 1000])
def test_pieces_find_all_common_values(work):
    rng = np.random.default_rng(5)
    for n, m in [(0, 0), (0, 5), (5, 0), (1, 1), (40, 60), (300, 20)]:
        a, b = (np.sort(rng.choice(400, size, replace=False)) for size in (n, m))
        at_a, at_b = common_ends(a, b, work)
        assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()
        cut_a, cut_b = merge_cuts(a, b, work)
        assert max(np.diff(cut_a + cut_b), default=0) <= work


def test_encoder_gives_the_tokenizer_librarys_ids():
    with open(BYTE_BPE, encoding="utf-8") as f:
        encoder = load_encoder(f.read())
    library = Tokenizer.from_file(BYTE_BPE)
    library.encode_special_tokens = True
    for text in filter(None, TEXTS):
        assert encoder.encode_ordinary(text) == library.encode(text, add_special_tokens=False).ids


def plain_groups(text):
    """Groups of ids, from walking over the bytes."""
    library, pieces = Tokenizer.from_file(BYTE_BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    if not text or "▁" in text:
        return []
    with open(BYTE_BPE, encoding="utf-8") as f:
        encoder = load_encoder(f.read())
    a, b = library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    size_b = [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b]
    ends_a = np.cumsum([len(encoder.decode_single_token_bytes(i)) for i in a]).tolist()
    ends_b = np.cumsum(size_b).tolist()
    groups, begun_a, begun_b = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        i, j = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a[begun_a:i], b[begun_b:j]))
        begun_a, begun_b = i, j
    return groups


def test_alignment_and_ratings(spark):
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "id int, text string, links string")
    want = [plain_groups(t) for t in TEXTS]
    for r in align_tokens(df, BYTE_BPE, PIECES).collect():
        groups = [(r.a_ids[i:k], r.b_ids[j:m]) for i, k, j, m in zip([0, *r.a_ends], r.a_ends, [0, *r.b_ends], r.b_ends, strict=False)]
        assert groups == want[r.id] and r.links == "own"
    links = Counter((a[-1], b[-1]) for groups in want for a, b in groups)
    top = {}
    for (_, b), n in links.items():
        top[b] = max(top.get(b, 0), n)
    aligned = align_tokens(df, BYTE_BPE, PIECES, wanted=("links",))
    for held in (0, 3, 1 << 20):  # however few pairs the tasks hold
        for r in rate_links(aligned, held).collect():
            pairs = [(a[-1], b[-1]) for a, b in want[r.id]]
            assert (r.count_sum, r.n_best) == (sum(links[p] for p in pairs), sum(links[p] == top[p[1]] for p in pairs))


def test_table_without_rows(spark):
    empty = spark.createDataFrame([], "id int, text string")
    assert rate_links(align_tokens(empty, BYTE_BPE, PIECES, wanted=("links",))).count() == 0
