"""BPE encoding and decoding with a byte-level tokenizer file from the ``tokenizers`` library.

Text is processed in chunks of bounded size. Each chunk is segmented at word boundaries, and its distinct segments
are pre-tokenized as configured in the file and passed to the merge transducer. No shuffle is required.
"""

from __future__ import annotations

import codecs
import json
import pickle
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.arrays import (
    NOT_WHITESPACE,
    to_binary_array,
    blocks,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from starloom.llm.documents import select_texts
from starloom.llm.merges import BYTE_SYMBOLS, MergeTransducer

STEP_BYTES = 1 << 20

# Default byte-level pre-tokenization pattern, used when the tokenizer file does not define one.
_BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_NORMALISERS = [{"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_WHITESPACE]
_SYMBOL_BYTES = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}


class TextEncoder:
    """Encodes texts as token ids. Added tokens in the input are recognized, but no special tokens are inserted."""

    def __init__(self, config: dict):
        model = config["model"]
        normalizers = _get_stage_steps(config["normalizer"])
        pre_tokenizers = _get_stage_steps(config["pre_tokenizer"])
        _check_supported(config, normalizers, pre_tokenizers)
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self.transducer = MergeTransducer(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added_pattern = (
            "|".join(map(regex.escape, sorted(self._added, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        self._words = regex.compile(
            pre_tokenizers[0]["pattern"]["Regex"]
            if len(pre_tokenizers) > 1
            else _BYTE_LEVEL_WORDS
        )
        self._lower_case = {"type": "Lowercase"} in normalizers
        self._front = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = to_byte_buffer(texts)
        segment_offsets = _find_segment_boundaries(data, offsets)
        ids = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        for start, end in pairwise(
            [
                *find_run_starts(segment_offsets[:-1] // STEP_BYTES),
                len(segment_offsets) - 1,
            ]
        ):
            segments = to_binary_array(
                data, segment_offsets[start : end + 1]
            ).dictionary_encode()
            tokens, token_offsets = self._encode_segments(
                segments.dictionary.cast(pa.string())
            )
            segment_indices = segments.indices.to_numpy()
            counts.append(np.diff(token_offsets)[segment_indices])
            ids.append(
                tokens[concat_ranges(token_offsets[segment_indices], counts[-1])]
            )
        token_offsets = lengths_to_offsets(np.concatenate(counts))[
            np.searchsorted(segment_offsets, offsets)
        ]
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), np.concatenate(ids)
        )

    def _encode_segments(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all segments and the offsets that delimit them.

        Code points below U+0300 never compose and are stable across Unicode versions, so they use a regex fast path.
        """
        needs_fallback = pc.match_substring_regex(
            segments, rf"[^\x00-\x{{2FF}}]|{self._added_pattern}"
        )
        needs_fallback = np.flatnonzero(needs_fallback.to_numpy(zero_copy_only=False))
        strings = segments.to_numpy(zero_copy_only=False)
        segment_words = list(
            map(
                self._words.findall,
                map(str.lower, strings) if self._lower_case else strings,
            )
        )
        for index in needs_fallback:
            segment_words[index] = self._split_unusual(strings[index])
        words = pa.array(list(chain.from_iterable(segment_words)), pa.string())
        data, offsets = to_byte_buffer(words)
        token_ids = self.transducer.run(data, offsets)
        for content, token_id in self._added.items():
            for word_index in pc.indices_nonzero(pc.equal(words, content)).to_pylist():
                token_ids[offsets[word_index] : offsets[word_index + 1]] = -1
                token_ids[offsets[word_index]] = token_id
        starts = np.flatnonzero(token_ids >= 0)
        return token_ids[starts], np.searchsorted(
            starts,
            offsets[lengths_to_offsets(np.fromiter(map(len, segment_words), np.int64))],
        )

    def _split_unusual(self, segment: str) -> list[str]:
        """Split an arbitrary segment into words using the tokenizer library's own Unicode tables."""
        words = []
        for part in regex.split(f"({self._added_pattern})", segment):
            if part in self._added:
                words.append(part)
                continue
            normalized = (
                self._front.normalizer.normalize_str(part)
                if self._front.normalizer
                else part
            )
            words += [
                _to_bytes(word).decode()
                for word, _ in self._front.pre_tokenizer.pre_tokenize_str(normalized)
            ]
        return words


class TextDecoder:
    """Decodes token ids incrementally, buffering incomplete UTF-8 sequences and tracking whether a text has started.

    If the tokenizer file has no decoder, the output is the raw token strings joined by spaces. With ``readable``,
    the output is the decoded text, with a space after each word. Unknown ids are skipped.
    """

    def __init__(self, config: dict, readable: bool = False):
        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(
                f"The decoder {config['decoder']['type']} is not supported"
            )
        self._spelled = not (config["decoder"] or readable)
        word_suffix = config["model"]["end_of_word_suffix"]
        vocab = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        table = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            if self._spelled:
                table[token_id] = f" {token}".encode()
            elif word_suffix and token.endswith(word_suffix):
                table[token_id] = _to_bytes(token.removesuffix(word_suffix)) + b" "
            else:
                table[token_id] = _to_bytes(token)
        self._table = pa.array(table, pa.large_binary())
        self._pending, self._begun = b"", False

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next ids and return the completed characters. Invalid UTF-8 bytes are replaced with U+FFFD."""
        data = to_byte_buffer(
            self._table.take(ids[(ids >= 0) & (ids < len(self._table))])
        )[0].tobytes()
        if data and not self._begun:
            data, self._begun = data[self._spelled :], True
        data = self._pending + data
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._pending = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush any incomplete character as U+FFFD and reset the decoder for the next text."""
        remainder = self._pending.decode(errors="replace")
        self._pending, self._begun = b"", False
        return remainder

    def decode(self, rows: pa.ListArray, step: int = 1 << 16) -> pa.Array:
        """Decode each row of token ids to text."""
        ids = rows.values.fill_null(-1).to_numpy()
        texts = []
        for row_start, row_end in pairwise(rows.offsets.to_pylist()):
            parts = [
                self.feed(ids[start : min(start + step, row_end)])
                for start in range(row_start, row_end, step)
            ]
            texts.append("".join([*parts, self.finish()]))
        return pa.array(texts, pa.string())


def encode_texts(
    docs: DataFrame, tokenizer_file: str, round_trip: bool = False, packed: bool = False
) -> DataFrame:
    """Return each document's token ``ids``, plus the ``decoded`` text if ``round_trip`` is set.

    The output matches the ``tokenizers`` library without special tokens, truncation or padding. Null or empty text
    produces no ids. Duplicate rows are each encoded. The tokenizer file is read on the driver and broadcast.
    With ``packed``, the ids are one binary value of little-endian 32-bit integers that a trainer can memory-map.
    """
    config = json.loads(Path(tokenizer_file).read_bytes())
    load_codecs = _broadcast_codecs(
        docs.sparkSession, TextEncoder(config), TextDecoder(config)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = load_codecs()
        for block in blocks(batches, STEP_BYTES):
            ids = encoder.encode(block["text"])
            encoded = pa.record_batch(
                {"doc_id": block["doc_id"], "ids": _pack_ids(ids) if packed else ids}
            )
            yield (
                encoded.append_column("decoded", decoder.decode(ids))
                if round_trip
                else encoded
            )

    schema = (
        f"doc_id long, ids {'binary' if packed else 'array<int>'}"
        + ", decoded string" * round_trip
    )
    return select_texts(docs).mapInArrow(encode, schema)


def decode_ids(
    encoded: DataFrame, tokenizer_file: str, readable: bool = False
) -> DataFrame:
    """Decode ``ids`` to ``text``, including special tokens. Null ids are skipped, and a null array gives empty text."""
    load_codecs = _broadcast_codecs(
        encoded.sparkSession,
        TextDecoder(json.loads(Path(tokenizer_file).read_bytes()), readable),
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (decoder,) = load_codecs()
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decoder.decode(batch["ids"])}
            )

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    valid_docs = encoded.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), ids.alias("ids")
    )
    return valid_docs.mapInArrow(decode, "doc_id long, text string")


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    return to_binary_array(
        ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
    )


def _broadcast_codecs(spark: SparkSession, *machines: object) -> Callable[[], tuple]:
    """Broadcast codecs, whose size is bounded by the vocabulary. Each call to the returned loader makes new copies."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(machines))
    return lambda: pickle.loads(broadcast.value)


def _get_stage_steps(stage: dict | None) -> list[dict]:
    return (
        []
        if stage is None
        else stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    )


def _check_supported(
    config: dict, normalizers: list[dict], pre_tokenizers: list[dict]
) -> None:
    """Raise ``ValueError`` if the tokenizer config does not allow segments to be encoded independently."""
    model = config["model"]
    types = [pre_tokenizer["type"] for pre_tokenizer in pre_tokenizers]
    keeps_matches = (
        (pre_tokenizers[0].get("behavior"), pre_tokenizers[0].get("invert"))
        == ("Removed", True)
        if types
        else False
    )
    has_custom_pattern = types == ["Split", "ByteLevel"] and keeps_matches
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if not (
        model["type"] == "BPE"
        and not any(unsupported_options)
        and all(step in _NORMALISERS for step in normalizers)
        and (has_custom_pattern or types == ["ByteLevel"] and not normalizers)
        and (pre_tokenizers[-1]["use_regex"], pre_tokenizers[-1]["add_prefix_space"])
        == (not has_custom_pattern, False)
    ):
        raise ValueError(
            "Only byte-level BPE files with NFC, lower-casing and one split pattern are supported"
        )


def _to_bytes(symbols: str) -> bytes:
    return symbols.translate(_SYMBOL_BYTES).encode("latin-1")


def _find_segment_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of whitespace runs that start with an ASCII character."""
    non_whitespace = np.frombuffer(data.tobytes().translate(NOT_WHITESPACE), bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = non_whitespace[:-1] & ~non_whitespace[1:]
    candidates = np.flatnonzero(is_boundary)
    # Skip runs that may have started with non-ASCII whitespace, whose second-to-last UTF-8 byte is always one of these.
    is_boundary[candidates[np.isin(data[candidates - 2], (0xC2, 0x9A, 0x80, 0x81))]] = (
        False
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
