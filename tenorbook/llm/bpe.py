"""Byte-level BPE encoding and decoding as a tree reduction.

Encoded text chunks form a monoid: adjacent chunks are joined by re-encoding a window around their boundary, and
this operation is associative. A text is recursively split in half into short leaves, which are then joined.
Within a leaf or window, byte pairs are merged by ``tiktoken``'s native implementation.
Documents are independent, so neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.types import StructType

from tenorbook.functions.columns import column
from tenorbook.llm.corpus import pack, text_or_empty, unpack
from tenorbook.sources.files import read_marker

# Pre-tokenisation pattern used by the public byte-level vocabularies. Merges never cross the resulting pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that no piece can span: the start of a whitespace run, and the end of a run of letters or digits.
# SPLIT_PATTERN has no lookbehind and only looks ahead from whitespace, so the two sides of such a *safe boundary*
# can be encoded independently.
_SAFE_BOUNDARY_PATTERN = (
    r"(?<=\S)(?=\s)|(?<=\p{L})(?=[\p{N}\p{P}\p{S}])|(?<=\p{N})(?=[\p{L}\p{P}\p{S}])"
)
_NEXT_BOUNDARY_RE = regex.compile(_SAFE_BOUNDARY_PATTERN)
_PREVIOUS_BOUNDARY_RE = regex.compile(_SAFE_BOUNDARY_PATTERN, regex.REVERSE)

# The vocabulary is broadcast, so its size is capped. Public vocabularies are a few megabytes.
MAX_VOCABULARY_BYTES = 64 * 2**20

_INITIAL_WINDOW_RADIUS = 16
# Rows per round-trip slice, limited because token ids and decoded bytes are held in memory together.
_SLICE_ROWS = 1_000
# The native pre-tokeniser overflows its stack at about a million consecutive spaces.
_MAX_SPLIT_LENGTH = 100_000

Vocabulary = dict[bytes, int]


def read_vocabulary(
    spark: SparkSession, name: str, folder: str | None = None
) -> Vocabulary:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line.

    ``folder`` may be on any file system that Spark supports. It defaults to the local path in ``TOKENIZER_DIR``.
    """
    path = (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )
    content = read_marker(spark, path)
    if content is None:
        raise FileNotFoundError(path)
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, filter(None, content.splitlines()))
    }


class TreeEncoder:
    """Recursive encoder that applies BPE merges to leaves of at most ``leaf_chars`` and to boundary windows."""

    def __init__(self, vocabulary: Vocabulary, leaf_chars: int) -> None:
        self._vocabulary = vocabulary
        self._leaf_chars = leaf_chars
        self._token_bytes = {rank: len(token) for token, rank in vocabulary.items()}
        self._splitting = self._merger(SPLIT_PATTERN)

    def _merger(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "leaves",
            pat_str=pattern,
            mergeable_ranks=self._vocabulary,
            special_tokens={},
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._merger(r"[\s\S]+")

    def _merge(self, text: str) -> list[int]:
        if len(text) <= _MAX_SPLIT_LENGTH:
            return self._splitting.encode_ordinary(text)
        return [
            token
            for piece in regex.findall(SPLIT_PATTERN, text)
            for token in self._unsplit.encode_ordinary(piece)
        ]

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text in a batch to token ids."""
        return pa.array(
            [np.array(self.encode(text.as_py()), np.int32) for text in texts],
            pa.list_(pa.int32()),
        )

    def encode(self, text: str) -> list[int]:
        """Encode a text to token ids."""
        if len(text) <= self._leaf_chars:
            return self._merge(text)
        left = text[: len(text) // 2]
        right = text[len(text) // 2 :]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(
        self, left: str, left_ids: list[int], right: str, right_ids: list[int]
    ) -> list[int]:
        """Return the token ids for the concatenation of two encoded texts.

        The window doubles until each side contains a safe boundary or is fully covered. Tokens outside those
        boundaries cannot change, so only the text between them is re-encoded.
        """
        radius = _INITIAL_WINDOW_RADIUS
        while True:
            left_match = _PREVIOUS_BOUNDARY_RE.search(left, max(0, len(left) - radius))
            right_match = _NEXT_BOUNDARY_RE.search(right, 0, radius)
            if (left_match or radius >= len(left)) and (
                right_match or radius >= len(right)
            ):
                break
            radius *= 2
        tail = left[left_match.start() if left_match else 0 :]
        head = right[: right_match.start() if right_match else None]
        prefix_ids = left_ids[
            : len(left_ids) - self._tokens_in(tail, reversed(left_ids))
        ]
        return (
            prefix_ids
            + self._merge(tail + head)
            + right_ids[self._tokens_in(head, right_ids) :]
        )

    def _tokens_in(self, text: str, ids: Iterable[int]) -> int:
        """Count the tokens, taken from ``ids`` in order, needed to cover the bytes of ``text``."""
        remaining_bytes = len(text.encode())
        count = 0
        tokens = iter(ids)
        while remaining_bytes:
            remaining_bytes -= self._token_bytes[next(tokens)]
            count += 1
        return count


class TreeDecoder:
    """Recursive decoder that concatenates raw bytes, so a character may span multiple tokens and leaves."""

    def __init__(self, vocabulary: Vocabulary, leaf_tokens: int) -> None:
        tokens = {rank: token for token, rank in vocabulary.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )
        self._is_known = self._tokens.is_valid().to_numpy(zero_copy_only=False)
        self._leaf_tokens = leaf_tokens

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids in a batch to bytes."""
        return pa.array([self.decode(ids.values) for ids in id_lists], pa.binary())

    def decode(self, ids: pa.Array | None) -> bytes | None:
        """Decode token ids to bytes. Return None if the list is null or contains a null or unknown id."""
        if ids is None or ids.null_count:
            return None
        ranks = ids.to_numpy()
        is_valid = (
            (ranks >= 0) & (ranks < len(self._tokens))
        ).all() and self._is_known[ranks].all()
        return self._concatenate(ids) if is_valid else None

    def _concatenate(self, ids: pa.Array) -> bytes:
        if len(ids) > self._leaf_tokens:
            return self._concatenate(ids[: len(ids) // 2]) + self._concatenate(
                ids[len(ids) // 2 :]
            )
        _, offsets, content = self._tokens.take(ids).buffers()
        return content[: np.frombuffer(offsets, np.int32)[len(ids)]].to_pybytes()


def _broadcast_vocabulary(spark: SparkSession, vocabulary: Vocabulary):
    if any(bytes([byte]) not in vocabulary for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary has a token for each of the 256 bytes."
        )
    if sum(map(len, vocabulary)) > MAX_VOCABULARY_BYTES:
        raise ValueError("The vocabulary is too large to send to every executor.")
    return spark.sparkContext.broadcast(vocabulary)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    leaf_chars: int = 1_024,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``token_ids`` column with each encoded text. Special token strings are encoded as ordinary text.

    The ids do not depend on ``leaf_chars``, and equal ranks merge leftmost first. Null and empty texts produce an
    empty array, and invalid UTF-8 is replaced with U+FFFD. All rows are preserved, including duplicates. An existing
    ``token_ids`` column is overwritten; other columns pass through. Empty input produces an empty DataFrame.
    """
    if leaf_chars < 1:
        raise ValueError("A leaf holds at least one character.")
    broadcast_vocab = _broadcast_vocabulary(documents.sparkSession, vocabulary)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            TreeEncoder(broadcast_vocab.value, leaf_chars).encode_all, batches
        )

    return documents.withColumn(
        "token_ids", encode_udf(make_valid_utf8(text_or_empty(text_column)))
    )


def decode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    leaf_tokens: int = 1_024,
    ids_column: str = "token_ids",
) -> DataFrame:
    """Decode each row's token ids into a binary ``decoded`` column. Cast it to a string to get the text.

    An empty list decodes to empty bytes. A null list, or one with a null or unknown id, decodes to null. Rows and
    columns are handled as in ``encode``.
    """
    if leaf_tokens < 1:
        raise ValueError("A leaf holds at least one token.")
    broadcast_vocab = _broadcast_vocabulary(documents.sparkSession, vocabulary)

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            TreeDecoder(broadcast_vocab.value, leaf_tokens).decode_all, batches
        )

    return documents.withColumn("decoded", decode_udf(column(ids_column)))


def _round_trip(
    documents: DataFrame,
    vocabulary: Vocabulary,
    leaf_size: int,
    text_column: str,
    result_ddl: str,
    result_fn: Callable[[pa.Array, pa.Array], pa.Array],
) -> DataFrame:
    """Add ``token_ids`` and the column declared by ``result_ddl``, computed as ``result_fn(decoded, texts)``."""
    if leaf_size < 1:
        raise ValueError("A leaf holds at least one character or token.")
    broadcast_vocab = _broadcast_vocabulary(documents.sparkSession, vocabulary)
    schema = StructType.fromDDL(f"token_ids array<int>, {result_ddl}")

    @arrow_udf(schema)
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TreeEncoder(broadcast_vocab.value, leaf_size)
        decoder = TreeDecoder(broadcast_vocab.value, leaf_size)
        for texts in (
            batch.slice(i, _SLICE_ROWS)
            for batch in batches
            for i in range(0, len(batch), _SLICE_ROWS)
        ):
            ids = encoder.encode_all(texts)
            yield pa.StructArray.from_arrays(
                [ids, result_fn(decoder.decode_all(ids), texts)], schema.names
            )

    packed = pack(
        documents, result=round_trip_udf(make_valid_utf8(text_or_empty(text_column)))
    )
    return unpack(packed, {name: col("result")[name] for name in schema.names})


def encode_and_decode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    leaf_size: int = 1_024,
    text_column: str = "text",
) -> DataFrame:
    """Encode and decode in a single UDF to avoid transferring the token ids to a second worker.

    Edge cases are handled as in ``encode``.
    """
    return _round_trip(
        documents,
        vocabulary,
        leaf_size,
        text_column,
        "decoded binary",
        lambda decoded, _: decoded,
    )


def encode_and_verify(
    documents: DataFrame,
    vocabulary: Vocabulary,
    leaf_size: int = 1_024,
    text_column: str = "text",
) -> DataFrame:
    """Like ``encode_and_decode``, but replace ``decoded`` with ``round_trips``: whether the bytes match the text."""

    def matches_input(decoded: pa.Array, texts: pa.Array) -> pa.Array:
        return pc.equal(decoded, texts.cast(pa.binary()))

    return _round_trip(
        documents,
        vocabulary,
        leaf_size,
        text_column,
        "round_trips boolean",
        matches_input,
    )
