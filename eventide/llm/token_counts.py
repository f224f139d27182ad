"""Token counts of byte-level BPE vocabularies, by merging alone."""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

# How such a tokenizer cuts text before merging: contractions; words, numbers and other signs, each
# with one leading space; white space. Python's patterns take other numbers than decimal digits for
# letters and do not know the newest characters; texts with such characters, or with characters
# beyond the basic plane, are cut by the library.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w{SPACES}]|_)+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
RARE = "".join(c for c in map(chr, range(0x10000)) if unicodedata.category(c) in ("Nl", "No", "Cn"))
REMEMBERED = 1_000_000   # distinct pieces whose counts a worker keeps
LONG = 100               # characters from which a piece is counted anew each time


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable Latin-1 characters
    for themselves, the others in order from code point 256."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter(dict):
    """Maps a piece of text to its number of tokens; counts are worked out when first asked for.

    ``ranks`` gives the merge rank of two adjacent symbols, taken as one number, and ``joined`` the
    symbol that the merge of each rank makes. Symbols below 256 are bytes.
    """

    def __init__(self, ranks: dict[int, int], joined: list[int], special: list[str]):
        super().__init__()
        self.ranks, self.joined = ranks, joined
        self.special_tokens = special
        self.pieces, self.rare = re.compile(PIECES), re.compile(f"[{re.escape(RARE)}\U00010000-\U0010ffff]")
        self.cut = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None

    @classmethod
    def load(cls, vocabulary: str) -> TokenCounter:
        """From the text of a vocabulary file in JSON form with byte-level merges."""
        model = json.loads(vocabulary)
        symbols: dict[str, int] = byte_letters()
        ranks: dict[int, int] = {}
        joined: list[int] = []
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            joined.append(symbols.setdefault(left + right, len(symbols)))
            ranks[symbols[left] << 20 | symbols[right]] = rank
        return cls(ranks, joined, [token["content"] for token in model["added_tokens"]])

    def __missing__(self, piece: str) -> int:
        symbols = piece.encode()
        count = self.merge(symbols)
        if len(piece) < LONG:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = count
        return count

    def merge(self, symbols: bytes) -> int:
        """Symbols left after merging: the lowest-rank adjacent pair goes first, of equal ones the
        leftmost. Symbols form a linked list; a heap holds the pairs, and a pair whose symbols
        have changed since is passed over."""
        known, joined = self.ranks.get, self.joined
        symbol = [*symbols, -1]  # the last one pairs with nothing
        count = end = len(symbols)
        after, before = [*range(1, end + 1)], [*range(-1, end)]
        heap = []
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            rank = known(pair[0] << 20 | pair[1])
            if rank is not None:
                heap.append(rank << 32 | i)
        heapq.heapify(heap)
        while heap:
            least = heapq.heappop(heap)
            i = least & 0xFFFFFFFF
            left, j = symbol[i], after[i]
            if left < 0 or known(left << 20 | symbol[j]) != least >> 32:
                continue
            new = joined[least >> 32]
            symbol[i], symbol[j] = new, -1
            count -= 1
            k = after[i] = after[j]
            before[k] = i
            rank = known(new << 20 | symbol[k])
            if rank is not None:
                heapq.heappush(heap, rank << 32 | i)
            h = before[i]
            if h >= 0:
                rank = known(symbol[h] << 20 | new)
                if rank is not None:
                    heapq.heappush(heap, rank << 32 | h)
        return count

    def split(self, text: str) -> list[str]:
        """The pieces of a text, which never merge with one another."""
        if text.isascii() or not self.rare.search(text):
            return self.pieces.findall(text)
        return [text[start:end] for _, (start, end) in self.cut(text)]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        parts = [text] if self.special is None else self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.split(part))) for part in parts)


def token_count(docs: DataFrame, vocabulary: str, text_col: str = "text") -> Column:
    """A column of ``docs``: the tokens of its text under the byte-level BPE vocabulary whose JSON
    file has the text ``vocabulary``. Strings of special tokens in a text count as one token;
    nothing is added at either end. Null and empty texts have 0."""
    counter = TokenCounter.load(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((counter.ranks, counter.joined, counter.special_tokens))
    made: list[TokenCounter] = []

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not made:
            made.append(TokenCounter(*shared.value))
        for batch in batches:
            yield pa.array([made[0].count(text.as_py()) for text in batch], pa.int64())

    return count(F.col(text_col))

