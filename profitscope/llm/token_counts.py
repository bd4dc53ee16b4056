"""Token counts of sections by offset-mapped attribution.

A document is encoded once, as a whole, so that its tokens are those a model
sees. The tokens' byte offsets are then joined to the sections' intervals. A
token that crosses a boundary belongs to the section in which it starts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.llm.tables import documents
from profitscope.llm.text_arrays import blocks, runs, text_bytes

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COLUMNS = ("section", "start", "n_bytes", "n_tokens", "n_crossing")


class OffsetEncoder:
    """A byte-level tokenizer read from a rank file, and the length of each of its tokens."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)

    def bounds(self, text: str) -> np.ndarray:
        """Byte offsets of all tokens' starts, and the text's end."""
        return np.concatenate([[0], np.cumsum(self.sizes[self.encoding.encode_to_numpy(text)])])


def attribute(bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sections from ``starts`` to ``ends``: the tokens that start inside, and those among them that end outside."""
    first, after = np.searchsorted(bounds[:-1], starts), np.searchsorted(bounds[:-1], ends)
    last = bounds[np.maximum(after, 1)] if len(bounds) > 1 else ends
    return after - first, ((after > first) & (last > ends)).astype(np.int64)


def line_sections(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sections of texts: their non-empty lines, each with the line feeds after it (the first also with those before)."""
    starts, _ = runs(data != 10, offsets)
    first = np.searchsorted(starts, offsets[:-1])
    has = np.flatnonzero(np.diff(offsets))
    starts = starts.copy()
    lines_only = np.diff(np.append(first, len(starts)))[has] > 0
    starts[first[has[lines_only]]] = offsets[has[lines_only]]
    starts = np.unique(np.concatenate([starts, offsets[has]]))
    return starts, np.append(starts[1:], offsets[-1])


def section_tokens(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text", sections=line_sections) -> DataFrame:
    """One row a section: key, section (from 0), start and n_bytes in UTF-8, n_tokens, and n_crossing tokens that end beyond it.

    ``ranks`` is the path of a rank file, readable on every executor; ``sections`` cuts the bytes of a batch of
    texts into intervals. The counts of a text's sections add up to its tokens where sections cover it. A null
    or empty text has one section without tokens.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = OffsetEncoder(ranks)
        for batch in batches:
            done = 0
            for block in blocks(batch["text"]):
                data, offsets = text_bytes(block)
                starts, ends = sections(data, offsets)
                at = np.searchsorted(starts, offsets)
                rows, columns = [], []
                for i, text in enumerate(block.to_pylist()):
                    own = slice(at[i], at[i + 1])
                    begin, end = (starts[own] - offsets[i], ends[own] - offsets[i]) if text and at[i + 1] > at[i] else (np.zeros(1, np.int64),) * 2
                    rows.append(np.full(len(begin), done + i))
                    columns.append(np.stack([np.arange(len(begin)), begin, end - begin, *attribute(encoder.bounds(text or ""), begin, end)]))
                done += len(block)
                values = [pa.array(x) for x in np.concatenate(columns, axis=1)]
                yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(np.concatenate(rows))), *values], ["key", *COLUMNS])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = ", ".join([f"key {rows.schema['key'].dataType.simpleString()}", *(f"{name} long" for name in COLUMNS)])
    return rows.mapInArrow(counted, schema).withColumnRenamed("key", key)


def document_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the lines of every document."""
    return section_tokens(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
