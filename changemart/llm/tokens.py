"""Encode whole texts with a byte-level BPE vocabulary, and decode token ids.

A text is halved until its parts are short, the parts are encoded, and neighbours
are joined on the way up.  A split may cut a word in two, so a join encodes the
text around it again.  That window grows on both sides until it starts and ends
where white space follows other text: there every split pattern match begins anew
whatever stands around it, so the tokens outside the window are those of the whole
text.  Joining is associative, and any cut gives the same tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.llm.tasks import by_slices, lean_batches

#: Which stretches of text are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 1 << 14
FIRST_WINDOW = 32


class Vocabulary:
    """Token bytes by rank, with an encoder for short texts."""

    def __init__(self, ranks: bytes):
        lines = [line.split() for line in ranks.splitlines() if line.strip()]
        by_bytes = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=by_bytes, special_tokens={})
        size = max(by_bytes.values()) + 1
        self.lengths = np.zeros(size, np.int64)
        for token, rank in by_bytes.items():
            self.lengths[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """The token ids of the whole text."""
        if len(text) <= PART_CHARS:
            return np.array(self.encoder.encode_ordinary(text), np.uint32)
        middle = len(text) // 2
        return self.join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, text: str, cut: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of ``text`` from those of ``text[:cut]`` and ``text[cut:]``."""
        start, end = _boundary_before(text, cut), _boundary_after(text, cut)
        kept = self._tokens_in(left[::-1], len(text[start:cut].encode()))
        dropped = self._tokens_in(right, len(text[cut:end].encode()))
        window = self.encoder.encode_ordinary(text[start:end])
        return np.concatenate([left[: len(left) - kept], np.array(window, np.uint32), right[dropped:]])

    def _tokens_in(self, ids: np.ndarray, size: int) -> int:
        """How many of the first ids make up ``size`` bytes."""
        count = FIRST_WINDOW
        while size and count < len(ids) and self.lengths[ids[:count]].sum() < size:
            count *= 2
        return int(np.searchsorted(np.cumsum(self.lengths[ids[:count]]), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ``ids``, joined up the same tree of halves."""
        if len(ids) <= PART_CHARS:
            return self.encoder.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _starts_anew(text: str, at: int) -> bool:
    return text[at] in " \n" and not text[at - 1].isspace()


def _boundary_before(text: str, cut: int) -> int:
    """The last place before ``cut`` where a match must begin; 0 if there is none."""
    at = cut - 1
    while at > 0 and not _starts_anew(text, at):
        at -= 1
    return max(at, 0)


def _boundary_after(text: str, cut: int) -> int:
    """The first place after ``cut`` where a match must begin; the end if there is none."""
    at = cut + 1
    while at < len(text) and not _starts_anew(text, at):
        at += 1
    return min(at, len(text))


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``; by default the 50k vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document ``n_tokens`` and digests of its ids and of the bytes they decode to.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers.  Null
    and empty texts have no tokens.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, rows = _vocabulary(shared.value), []
        for text in batch.column(1):
            ids = words.encode(text.as_py() or "")
            rows.append((len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), hashlib.sha256(words.decode(ids)).hexdigest()))
        counts, encoded, decoded = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
            [id_column, "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    kind = docs.schema[id_column].dataType.simpleString()
    return lean_batches(docs).select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(
        by_slices(work), f"`{id_column}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encode_texts(docs: DataFrame, ranks: bytes, text_column: str = "text") -> DataFrame:
    """``docs`` with the text replaced by its ``token_ids`` (array of int; null for a null text).

    A column that has this name already is replaced; repeated rows are encoded alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        words = _vocabulary(shared.value)
        ids = [words.encode(text.as_py()).astype(np.int32) if text.is_valid else None for text in texts]
        return pa.array(ids, pa.list_(pa.int32()))

    others = [docs[c] for c in docs.columns if c not in (text_column, "token_ids")]
    return lean_batches(docs).select(*others, encode(docs[text_column]).alias("token_ids"))


def decode_ids(rows: DataFrame, ranks: bytes, ids_column: str = "token_ids") -> DataFrame:
    """``rows`` with the ids replaced by the ``text`` they stand for (null for null)."""
    shared = rows.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        words = _vocabulary(shared.value)
        texts = [None if ids is None else words.decode(np.array(ids, np.uint32)).decode("utf-8", "replace") for ids in lists.to_pylist()]
        return pa.array(texts, pa.string())

    others = [rows[c] for c in rows.columns if c not in (ids_column, "text")]
    return rows.select(*others, decode(rows[ids_column]).alias("text"))
