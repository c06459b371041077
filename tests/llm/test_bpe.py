import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starloom.llm import bpe
from starloom.llm.bpe import TextDecoder, TextEncoder, decode_ids, encode_texts
from starloom.llm.merges import BYTE_SYMBOLS, MergeTransducer, sufficient_lookahead
from starloom.llm.queries import word_tokenizer_file
from starloom.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    make_empty_documents,
    random_text,
    with_duplicate_row,
)

WORD_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [*" \n\t\r'sStd.!1²aZéİΣς漢🙂\x00\x1c\x85\xa0", "  ", "'ll"]
TEXT_FRAGMENTS += map(
    chr, (0x301, 0x323, 0x1100, 0x1161, 0x2003, 0x3000, 0x212B, 0x1E900)
)
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "the",
    "ing",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer_spec(name):
    return json.loads(Path(get_tokenizer_path(name)).read_bytes())


def encode_with_library(name, texts):
    encoded = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def apply_merges_sequentially(symbols, merges):
    for left, right in merges:
        merged = []
        for symbol in symbols:
            merged.append(
                merged.pop() + symbol
                if merged[-1:] == [left] and symbol == right
                else symbol
            )
        symbols = merged
    return symbols


def test_lookahead_equals_longest_merge_chain():
    chain = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert (
        apply_merges_sequentially("abcd", chain)[0]
        != apply_merges_sequentially("abcde", chain)[0]
    )
    assert (sufficient_lookahead(chain), sufficient_lookahead(chain[::-1])) == (4, 1)
    with pytest.raises(ValueError, match="out of order"):
        sufficient_lookahead([("ab", "a"), ("a", "b")])


@pytest.mark.parametrize("seed", range(40))
def test_minimum_window_matches_whole_word_tokenization(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 10:
        if (
            "".join(merge := (rng.choice(tokens), rng.choice(tokens))) not in tokens
            and len("".join(merge)) < 5
        ):
            merges.append(merge)
            tokens.append("".join(merge))
    vocabulary = {
        token: token_id for token_id, token in enumerate(BYTE_SYMBOLS + tokens[3:])
    }
    transducer = MergeTransducer(vocabulary, merges)
    transducer.window = transducer.lookahead + 5
    word = "".join(rng.choices(tokens, k=120))
    ids = transducer.run(
        np.frombuffer(word.encode(), np.uint8), np.array([0, len(word)])
    )
    assert ids[ids >= 0].tolist() == [
        vocabulary[token] for token in apply_merges_sequentially(word, merges)
    ]


@pytest.mark.parametrize("name", [WORD_FILE, BYTE_FILE])
def test_encode_and_decode_match_tokenizers_library(name, monkeypatch):
    monkeypatch.setattr(bpe, "STEP_BYTES", 5000)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(4000)
    ]
    texts += [
        f"A{chr(codepoint)}b {chr(codepoint)}{chr(codepoint)} \n!{chr(codepoint)}1"
        for codepoint in range(0x400)
    ]
    texts += [
        "a" * 20_001,
        random_text(1, 1500).replace(" ", ""),
        "漢字" * 3000,
        " " * 9000 + "x",
        "-=" * 5000,
    ]
    encoded = TextEncoder(load_tokenizer_spec(name)).encode(pa.array(texts))
    expected = encode_with_library(name, texts)
    assert [
        text
        for text, ids, expected_ids in zip(texts, encoded.to_pylist(), expected)
        if ids != expected_ids
    ] == []
    decoded = Tokenizer.from_file(get_tokenizer_path(name)).decode_batch(
        expected, skip_special_tokens=False
    )
    assert (
        TextDecoder(load_tokenizer_spec(name)).decode(encoded, step=7).to_pylist()
        == decoded
    )


def test_decoder_buffers_incomplete_utf8_sequences():
    decoder, (ids,) = TextDecoder(load_tokenizer_spec(BYTE_FILE)), encode_with_library(
        BYTE_FILE, ["a🙂"]
    )
    assert [decoder.feed(np.array([token_id])) for token_id in ids] == [
        "a",
        *[""] * (len(ids) - 2),
        "🙂",
    ]
    malformed_sequences = np.random.default_rng(0).integers(90, 260, (300, 6)).tolist()
    expected = Tokenizer.from_file(get_tokenizer_path(BYTE_FILE)).decode_batch(
        malformed_sequences
    )
    assert decoder.decode(pa.array(malformed_sequences), step=1).to_pylist() == expected


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(2, 100_000)]
    encoded = encode_texts(
        with_duplicate_row(make_documents(spark, texts), 7),
        get_tokenizer_path(BYTE_FILE),
    )
    assert {doc_id: row.ids for doc_id, row in by_id(encoded).items()} == dict(
        enumerate(encode_with_library(BYTE_FILE, texts))
    )
    decoded = decode_ids(encoded, get_tokenizer_path(BYTE_FILE)).collect()
    assert sorted(decoded) == sorted(
        (doc_id, text or "") for doc_id, text in [*enumerate(texts), (7, texts[7])]
    )


def test_handles_invalid_token_ids_and_empty_input(spark):
    (ids,) = encode_with_library(WORD_FILE, ["Héllo   WORLD"])
    rows = [(0, None), (1, []), (2, [None, -1, *ids, 10**6]), (None, [1])]
    decoded = decode_ids(
        create_local_dataframe(spark, rows, "doc_id long, ids array<int>"),
        get_tokenizer_path(WORD_FILE),
        readable=True,
    )
    assert sorted(decoded.collect()) == [(0, ""), (1, ""), (2, "héllo world ")]
    assert (
        encode_texts(make_empty_documents(spark), get_tokenizer_path(WORD_FILE)).count()
        == 0
    )


def test_rejects_unsupported_tokenizer_spec():
    with pytest.raises(ValueError, match="supported"):
        TextEncoder(load_tokenizer_spec(WORD_FILE) | {"normalizer": {"type": "NFKC"}})


def test_packed_output_encodes_same_ids_as_uint32(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    unpacked, packed = (
        by_id(encode_texts(docs, word_tokenizer_file(), packed=is_packed))
        for is_packed in (False, True)
    )
    assert {
        doc_id: np.frombuffer(row.ids, "<u4").tolist() for doc_id, row in packed.items()
    } == dict(unpacked.values())
