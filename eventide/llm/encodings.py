"""Token ids and lengths of texts by the library, for operators whose own work is another."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.bpe_codec import letters_of_bytes

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=1)
def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The encoding of a byte-level vocabulary file's text, without special tokens."""
    byte_of = {letter: b for b, letter in enumerate(letters_of_bytes())}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in json.loads(vocabulary)["model"]["vocab"].items()}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_lengths(docs: DataFrame, vocabulary: str, text_col: str = "text") -> Column:
    """A column of ``docs``: the tokens of its text, special tokens' strings taken as plain text. Null and
    empty texts have 0."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoding(shared.value).encode_ordinary
        for batch in batches:
            yield pa.array([len(encode(text.as_py() or "")) for text in batch], pa.int64())

    return lengths(F.col(text_col))
