"""Byte-level BPE encoding and decoding, with long texts encoded as a tree.

A long text is halved until its parts are short; the parts are encoded in
parallel and joined pairwise. The tokens around a joint may be wrong, since
neither side saw the other. So a window of tokens around it is encoded again,
and grows until its first and last tokens are those that both sides have
already. Valid BPE output is one whose neighbouring tokens are valid next to
each other, so the joined tokens are then those of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read_table
from starloom.llm.text_blocks import as_bytes

PART_CHARS = 16_384
WINDOW_TOKENS = 16
AGREEING_TOKENS = 4
PARALLEL_PARTS = 4
#: The usual splits of byte-level BPE: contractions, letters, numbers, other marks, white space.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE tokenizer, from the contents of its ``tokenizer.json`` file."""

    def __init__(self, definition: bytes):
        described = json.loads(definition)
        model, splitter = described["model"], described["pre_tokenizer"] or {}
        merged = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"]]
        ids = [model["vocab"][m] for m in merged]
        if described["normalizer"] or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or ids != sorted(ids):
            raise ValueError("not a plain byte-level BPE tokenizer whose ids follow its merges")
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        byte_of = _byte_of_character()
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
        self._codec = tiktoken.Encoding("byte-bpe", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens=special)
        self._inside = np.zeros(self._codec.n_vocab, bool)  # tokens that begin within a character
        for token, i in ranks.items():
            self._inside[i] = 0x80 <= token[0] < 0xC0

    def encode(self, text: str, part_chars: int = PART_CHARS) -> np.ndarray:
        """The token ids of the whole text, as 32-bit numbers."""
        if len(text) <= part_chars:
            return self._codec.encode_to_numpy(text, allowed_special="all")
        parts = [text]
        while len(parts[0]) > part_chars:
            parts = [half for p in parts for half in (p[: len(p) // 2], p[len(p) // 2 :])]
        encoded = self._codec.encode_batch(parts, num_threads=PARALLEL_PARTS, allowed_special="all")
        tokens = [np.array(ids, np.uint32) for ids in encoded]
        while len(tokens) > 1:
            tokens = [self._joined(a, b) for a, b in zip(tokens[::2], tokens[1::2])]
        return tokens[0]

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        size = WINDOW_TOKENS
        while True:
            start, end = max(0, len(left) - size), min(len(right), size)
            while start and self._inside[left[start]]:
                start -= 1
            while end < len(right) and self._inside[right[end]]:
                end += 1
            window = self.encode_whole(self.decode(np.concatenate([left[start:], right[:end]])))
            first, last = left[start : start + AGREEING_TOKENS], right[max(0, end - AGREEING_TOKENS) : end]
            if (not start or np.array_equal(window[: len(first)], first)) and (
                end == len(right) or np.array_equal(window[-len(last) :], last)
            ):
                return np.concatenate([left[:start], window, right[end:]])
            size *= 2

    def encode_whole(self, text: str) -> np.ndarray:
        return self._codec.encode_to_numpy(text, allowed_special="all")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return self._codec.decode_bytes(ids.tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes) -> ByteBpe:
    return ByteBpe(definition)


def _shared_definition(spark: SparkSession, path: str):
    """The tokenizer's file, read once here and sent to every executor; a few megabytes at most."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(spark: SparkSession, tokenizer_path: str, text: str = "text") -> Column:
    """The ``token_ids`` of a text column and whether they decode to it (``decodes``), as a struct; a null text is empty.

    Both come from one function, so that a task needs one Python worker with one tokenizer.
    """
    definition = _shared_definition(spark, tokenizer_path)

    def encode(texts: pa.Array) -> pa.Array:
        codec = _tokenizer(definition.value)
        ids, decodes = [], []
        for value in as_bytes(texts):
            whole = value.as_py().decode()
            ids.append(codec.encode(whole).astype(np.int32))
            decodes.append(codec.decode(ids[-1]) == whole)
        offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))
        return pa.StructArray.from_arrays([lists, pa.array(decodes, pa.bool_())], ["token_ids", "decodes"])

    return F.arrow_udf(encode, "token_ids array<int>, decodes boolean").asNondeterministic()(F.col(text).cast("binary"))


def token_text(spark: SparkSession, tokenizer_path: str, ids: str) -> Column:
    """The text of a column of token ids; null ids have none."""
    definition = _shared_definition(spark, tokenizer_path)

    def decode(column: pa.Array) -> pa.Array:
        codec = _tokenizer(definition.value)
        return pa.array([codec.decode(np.asarray(i.values)) if i.is_valid else None for i in column], pa.string())

    return F.arrow_udf(decode, "string")(F.col(ids))


def tokenized(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, lang and source of every document with its token ids, and whether they decode to its text."""
    coded = documents.select("doc_id", "lang", "source", encoded(documents.sparkSession, tokenizer_path).alias("coded"))
    return coded.select("doc_id", "lang", "source", F.size("coded.token_ids").alias("n_tokens"), "coded.token_ids", "coded.decodes")


def round_trips(spark: SparkSession, documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document the number and digest of its token ids and the digest of the text decoded from them.

    A null text counts as empty. Ids are digested as little-endian 32-bit numbers.
    """
    definition = _shared_definition(spark, tokenizer_path)

    def coded(texts: pa.Array) -> pa.Array:
        codec = _tokenizer(definition.value)
        rows = []
        for text in as_bytes(texts):
            ids = codec.encode(text.as_py().decode())
            decoded = codec.decode(ids).encode()
            rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        counts, ids, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    digests = F.arrow_udf(coded, "n_tokens long, ids_sha256 string, decoded_sha256 string").asNondeterministic()
    found = documents.select("doc_id", digests(F.col("text").cast("binary")).alias("coded"))
    return found.select("doc_id", "coded.*")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded again."""
    return round_trips(spark, read_table(spark, folder, "documents"), tokenizer_file())
