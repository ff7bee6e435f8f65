"""Tokenization and token counting with a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from spendlake.llm.texts import map_texts, decode_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern applied before byte-level BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_CHARS = 1 << 16


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer with a broadcast vocabulary. Appends an end-of-text token to every text, including nulls."""

    _encoding: Broadcast
    end_of_text: int

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Load a tiktoken rank file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, file.read_bytes().splitlines())
        }
        encoding = tiktoken.Encoding(
            file.stem, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return cls(spark.sparkContext.broadcast(encoding), len(ranks))

    def encode(self, text: str) -> list[int]:
        tokens = []
        for chunk in _iter_chunks(text):
            tokens += self._encoding.value.encode_ordinary(chunk)
        return [*tokens, self.end_of_text]

    def decode(self, tokens: list[int]) -> str:
        return self._encoding.value.decode(
            [token for token in tokens if token != self.end_of_text]
        )

    def count(self, text: Column | str = "text") -> Column:
        """Return the token count of each text."""
        return map_texts(
            lambda texts: pa.array(
                [len(self.encode(doc)) for doc in decode_texts(texts)]
            ),
            "bigint",
            text,
        )

    def ids(self, text: Column | str = "text") -> Column:
        """Return the token IDs of each text."""
        return map_texts(
            lambda texts: pa.array(
                map(self.encode, decode_texts(texts)), pa.list_(pa.int32())
            ),
            "array<int>",
            text,
        )


def _iter_chunks(text: str) -> Iterator[str]:
    """Split text into chunks to bound the regex's memory use, breaking at word boundaries where possible."""
    start = 0
    while len(text) - start > _CHUNK_CHARS:
        window = text[start : start + _CHUNK_CHARS]
        chunk = window.rpartition(" ")[0].rstrip() or window
        yield chunk
        start += len(chunk)
    yield text[start:]
