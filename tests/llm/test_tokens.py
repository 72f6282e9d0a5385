"""Encoding, decoding and counting tokens, against the libraries themselves."""

import os

import pytest

ODD = [
    None, "", " ", "\n\n  x  \n", "don't we'll I'd 've 's's ''s", "a  b\t\tc \r\n d", "été naïve Straße ça", "日本語 テスト 123 ٣٤",
    "x  y  z", "<|endoftext|>", "a <|endoftext|><|endoftext|> b", "emoji 😀😀 👩‍👩‍👧 !!", "\x00\x1c\x1d a\x85b", "՘\U00016ea7 new",
    "word " * 5000, "x" * 20000, "12345678901 1,000.5", "%%% *** ### |", "a b c", "a b c",
]


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_encode_equals_library_and_decodes(spark, frame, prose, folder):
    from flowlens.llm import bpe

    path = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    texts = ODD + [prose(i, 200, 5000) for i in range(20)]
    with open(path, "rb") as file:
        library = bpe._encoding(file.read())
    rows = bpe.decode(bpe.encode(frame(texts), path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.document.doc_id] or ""
        assert list(r.ids) == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    both = bpe.encode(frame(texts), path, decoded=True).collect()
    assert sorted(map(repr, both)) == sorted(map(repr, rows))
    assert bpe.encode(frame(["a"]).limit(0), path).count() == 0


def test_counts_equal_library(spark, frame, prose, folder, monkeypatch):
    from tokenizers import Tokenizer

    from flowlens.llm import token_counts

    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ODD + [prose(i, 200, 5000) for i in range(20)]
    rows = token_counts.count_tokens(frame(texts), path).collect()
    got = {r.document.doc_id: (r.n_bytes, r.n_tokens) for r in rows}
    want = [(len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for t in texts]
    assert [got[i] for i in range(len(texts))] == want
    assert token_counts.count_tokens(frame(["a"]).limit(0), path).count() == 0


def test_pieces_never_cut_a_match():
    import random

    import regex

    from flowlens.llm.pretokens import SPLIT, pretokens

    matches, rng = regex.compile(SPLIT).findall, random.Random(7)
    for _ in range(20_000):
        text = "".join(rng.choice(" \n\t a b'sé\x1c\xa0\0.1") for _ in range(rng.randrange(10)))
        assert [m for piece in pretokens(text) for m in matches(piece)] == matches(text)
