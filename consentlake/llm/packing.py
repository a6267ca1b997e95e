"""Packing of tokenised documents into training windows of fixed length.

Bounded-space packing: each task keeps a fixed number of open windows, puts a
piece where it fits best, and closes the fullest window when it fits nowhere.  The
windows still open at the end of a task are merged: their pieces are packed again,
longest first, by fewer and fewer tasks.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.common import read_table, stage, text_slices

END_ID = 0
_SCHEMA = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, open boolean"
# How the vocabulary's tokenizer splits a text before it joins bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"
# Unicode's white space, which \s stands for in the pattern.
_LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_MERGED_ROWS = 20_000


def encoder(ranks: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, from a file of byte-pair ranks.

    The name of the special token that ends a text has the id after the last rank.
    """
    import tiktoken

    with open(ranks, "rb") as lines:
        pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {_SPECIAL: max(pairs.values()) + 1}
    tokens = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=pairs, special_tokens=special)
    blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=pairs, special_tokens={})

    def encode(text: str) -> np.ndarray:
        runs = [m.span() for m in _LONG_BLANK.finditer(text)]
        if not runs:
            return tokens.encode_to_numpy(text, allowed_special="all")
        # The pattern goes back over a run of white space step by step, which fails on very long ones.
        # Such a run is one part, but for its last character where a word follows.
        parts, at = [], 0
        for start, end in runs:
            end -= end < len(text) and not text.startswith(_SPECIAL, end)
            parts += tokens.encode_to_numpy(text[at:start], allowed_special="all"), blanks.encode_to_numpy(text[start:end])
            at = end
        return np.concatenate((*parts, tokens.encode_to_numpy(text[at:], allowed_special="all")))

    return encode


class _Windows:
    """The open windows of one task."""

    def __init__(self, length: int, most: int, level: int) -> None:
        self.length, self.most = length, most
        self.next_id = (level << 58) | (TaskContext.get().partitionId() << 33)
        self.left: list[int] = []
        self.held: list[list[tuple]] = []
        self.done: list[tuple] = []

    def place(self, piece: tuple, size: int) -> None:
        fits = [(left, i) for i, left in enumerate(self.left) if left >= size]
        if fits:
            at = min(fits)[1]
        else:
            if len(self.left) == self.most:
                self.close(self.left.index(min(self.left)), False)
            at = len(self.left)
            self.left.append(self.length)
            self.held.append([])
        self.held[at].append((*piece, self.length - self.left[at]))
        self.left[at] -= size
        if self.left[at] == 0:
            self.close(at, False)

    def close(self, at: int, is_open: bool) -> None:
        self.done += [(*piece, self.next_id, offset, is_open) for *piece, offset in self.held.pop(at)]
        self.left.pop(at)
        self.next_id += 1

    def rows(self, end: bool = False, is_open: bool = False) -> pa.RecordBatch:
        while end and self.left:
            self.close(len(self.left) - 1, is_open)
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "open"]
        columns = zip(*self.done, strict=True) if self.done else [[]] * len(names)
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
        self.done = []
        return batch


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, open_windows: int = 64) -> DataFrame:
    """Pack the texts of all rows into windows of at most `length` tokens.

    Takes doc_id and text; other columns are ignored.  `tokenizer` is a file of
    byte-pair ranks, at the same path on every machine.  A document is its text's
    ids and END_ID, so a null or empty text is one token.  Documents longer than
    a window fill windows of their own; the rest of each is one piece.  Returns a
    row for each piece: doc_id, start (its first token in the document), ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (its
    window, and its place there).  Repeated rows are packed each time.
    """

    def first(batches):
        encode, windows = encoder(tokenizer), _Windows(length, open_windows, 0)
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 22):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    own = np.append(encode(text or ""), np.uint32(END_ID)).astype("<u4")
                    for start in range(0, len(own), length):
                        piece = own[start : start + length]
                        windows.place((doc_id, start, piece.tobytes(), len(own)), len(piece))
                yield windows.rows()
        yield windows.rows(end=True, is_open=True)

    def again(level: int, last: bool):
        def merge(batches):
            pieces = [row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True)]
            windows = _Windows(length, len(pieces) if last else open_windows, level)
            for piece in sorted(pieces, key=lambda x: -len(x[2])):
                windows.place(piece, len(piece[2]) // 4)
            yield windows.rows(end=True, is_open=not last)

        return merge

    packed = stage(docs.select("doc_id", "text").mapInArrow(first, _SCHEMA), "packed")
    closed, level, tasks = packed.filter("not open"), 0, 0
    while tasks != 1:
        level += 1
        tasks = max(1, packed.filter("open").count() // _MERGED_ROWS)
        packed = stage(packed.filter("open").coalesce(tasks).mapInArrow(again(level, tasks == 1), _SCHEMA), "packed")
        closed = closed.union(packed.filter("not open"))
    return closed.drop("open")


def digest(pieces: DataFrame) -> DataFrame:
    """The pieces with their ids replaced by length and checksum."""
    size, checksum = F.length("ids").cast("bigint") / 4, F.crc32("ids")
    return pieces.select("doc_id", "start", size.cast("bigint").alias("length"), checksum.alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def public_tokenizer() -> str:
    """The ranks of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in windows of 1024 tokens."""
    return digest(pack(read_table(spark, folder, "documents"), public_tokenizer()))
