"""Encoding and decoding of texts with a byte-pair vocabulary whose tokens mark the ends of words.

Merging pair by pair is not needed: a sequence of tokens is the encoding of a word exactly if every
two neighbours stay apart when their letters are merged by themselves. So the encoder takes the
longest token at each place, steps to a shorter one where neighbours would have merged, and steps
back where no token is left. A place is entered once at most, so time grows with the word's length.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REMEMBERED = 250_000   # distinct runs without white space whose tokens a worker keeps
LONG = 100             # characters from which a run is encoded anew each time
CHECKED = 500_000      # pairs of tokens whose compatibility a worker keeps
ROWS = 200             # texts decoded together
NEVER = 1 << 62        # rank of two tokens that do not merge
ENDING = 0x1000        # added to a letter that ends a word
COMPOSED = "\u0250"    # below it, characters keep their class in every version of Unicode and never combine
# White space at which a text can be cut without a change to its tokens; other kinds stay within a run.
RUNS = re.compile(r"[^ \t\n\r]+")


def letters_of_bytes() -> Iterator[str]:
    """The vocabulary's letter for each byte: printable Latin-1 characters stand for themselves,
    the others for code points from 256 on."""
    free = 256
    for b in range(256):
        if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE:
            yield chr(b)
        else:
            yield chr(free)
            free += 1


class Codec(dict):
    """Maps a run of characters without white space to its token ids, packed as little-endian
    unsigned 32-bit integers; they are worked out when first asked for."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        parts = json.loads(vocabulary)
        model = parts["model"]
        suffix = model["end_of_word_suffix"]
        if not suffix or parts["decoder"]:
            raise ValueError("the vocabulary must mark the ends of words and have no decoder of its own")
        library = Tokenizer.from_str(vocabulary)
        self.clean, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        splits = parts["pre_tokenizer"]["pretokenizers"]
        self.cut_composed = regex.compile(splits[0]["pattern"]["Regex"]).findall
        self.letters = {b: text for b, text in enumerate(letters_of_bytes())}
        self.words: dict[str, bytes] = {}
        self.special = {token["content"]: array("I", [token["id"]]).tobytes() for token in parts["added_tokens"]}
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, sorted(self.special, key=len, reverse=True)))})")

        ids = model["vocab"]
        size = 1 + max(*ids.values(), *(token["id"] for token in parts["added_tokens"]))
        self.length, self.shorter = [0] * size, [-1] * size
        self.automaton = ahocorasick.Automaton()
        letters: dict[str, int] = {}
        for token, i in ids.items():
            ends = token.endswith(suffix)
            text = token.removesuffix(suffix)
            letters[text[:-1] + chr(ord(text[-1]) + ENDING) if ends else text] = i
        for text, i in letters.items():
            self.length[i] = len(text)
            self.automaton.add_word(text, (len(text) - 1, i))
            self.shorter[i] = next((letters[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in letters), -1)
        self.automaton.make_automaton()

        self.ranks: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}   # the two tokens that a merge joined
        self.made = [NEVER] * size                     # the rank of that merge
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = ids[left], ids[right]
            whole = ids[left.removesuffix(suffix) + right]
            self.ranks[pair], self.halves[whole], self.made[whole] = rank, pair, rank
        self.compatible: dict[int, bool] = {}

    def split(self, run: str) -> Iterator[str]:
        """The words of a run, lower-cased and in the vocabulary's letters. The library does it where
        characters may combine."""
        if max(run) >= COMPOSED:
            return (word for word, _ in self.cut(self.clean(run)))
        words = self.cut_composed(run.lower())
        return iter(words) if run.isascii() and run.isprintable() else (
            word.encode().decode("latin-1").translate(self.letters) for word in words
        )

    def edge(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """The tokens that stand at one edge of ``token`` while it is merged, first a single letter and
        last itself, each with the rank of the merge that ends it."""
        stack = [token]
        while stack[-1] in self.halves:
            stack.append(self.halves[stack[-1]][side])
        for i in range(len(stack) - 1, -1, -1):
            yield stack[i], self.made[stack[i - 1]] if i else NEVER

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the letters of both tokens gives these two tokens. Of equal ranks, the
        pair further left merges first."""
        lefts, rights = self.edge(left, 1), self.edge(right, 0)
        (a, a_ends), (b, b_ends) = next(lefts), next(rights)
        while True:
            rank = self.ranks.get((a, b), NEVER)
            if rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                a, a_ends = next(lefts)
            else:
                b, b_ends = next(rights)

    def fit(self, left: int, right: int) -> bool:
        """What :meth:`stay_apart` says, looked up where it is known."""
        pair = left << 32 | right
        known = self.compatible.get(pair)
        if known is None:
            if len(self.compatible) >= CHECKED:
                self.compatible.clear()
            known = self.compatible[pair] = self.stay_apart(left, right)
        return known

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given in the vocabulary's letters."""
        word = word[:-1] + chr(ord(word[-1]) + ENDING)
        path = [token for _, (_, token) in self.automaton.iter_long(word)]
        if all(map(self.fit, path, path[1:])) and sum(map(self.length.__getitem__, path)) == len(word):
            return path
        longest = array("i", [-1]) * len(word)
        for end, (before, token) in self.automaton.iter(word):
            longest[end - before] = token
        length, shorter = self.length, self.shorter
        closed = bytearray(len(word) + 1)   # places from which the rest of the word cannot be reached
        path = []
        at, token = 0, longest[0]
        while True:
            while token >= 0:
                if not closed[at + length[token]] and (not path or self.fit(path[-1], token)):
                    break
                token = shorter[token]
            if token < 0:
                closed[at] = 1
                if not path:
                    raise ValueError("the vocabulary lacks a letter")
                token = path.pop()
                at -= length[token]
                token = shorter[token]
                continue
            path.append(token)
            at += length[token]
            if at == len(word):
                return path
            token = longest[at]

    def __missing__(self, run: str) -> bytes:
        found = []
        for word in self.split(run):
            packed = self.words.get(word)
            if packed is None:
                packed = array("I", self.encode_word(word)).tobytes()
                if len(word) < LONG:
                    if len(self.words) >= REMEMBERED:
                        self.words.clear()
                    self.words[word] = packed
            found.append(packed)
        packed = b"".join(found)
        if len(run) < LONG:
            if len(self) >= REMEMBERED:
                self.clear()
            self[run] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not any(special in text for special in self.special):
            return b"".join(map(self.__getitem__, RUNS.findall(text)))
        parts = self.special_pattern.split(text)
        return b"".join(self.special[part] if i % 2 else b"".join(map(self.__getitem__, RUNS.findall(part)))
                        for i, part in enumerate(parts))


class TokenTexts:
    """The texts of all tokens one after the other, each with a space behind it, and where each begins."""

    def __init__(self, vocabulary: str):
        parts = json.loads(vocabulary)
        texts = {i: token for token, i in parts["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parts["added_tokens"]}
        texts = [f"{texts.get(i, '')} ".encode() for i in range(1 + max(texts))]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.cumsum([0, *map(len, texts)])

    def decode(self, packed: pa.Array) -> pa.Array:
        """Texts of packed ids, without nulls."""
        bounds = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset:packed.offset + len(packed) + 1] // 4
        data = packed.buffers()[2] or b""
        ids = np.frombuffer(data, np.uint32, bounds[-1] - bounds[0], 4 * bounds[0]) if bounds[-1] > bounds[0] else np.empty(0, np.uint32)
        ends = (bounds - bounds[0])[1:]
        length = (self.offsets[1:] - self.offsets[:-1])[ids]
        length[ends[np.diff(bounds) > 0] - 1] -= 1   # no space behind the last token
        stops = np.cumsum(length)
        at = np.repeat(self.offsets[ids] - (stops - length), length) + np.arange(stops[-1] if len(stops) else 0)
        offsets = np.append(0, np.append(0, stops)[ends]).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(packed), [None, pa.py_buffer(offsets), pa.py_buffer(self.text[at])])


@lru_cache(maxsize=2)
def load_codec(vocabulary: str) -> Codec:
    """The codec of a vocabulary file's text, made once in each worker."""
    return Codec(vocabulary)


@lru_cache(maxsize=2)
def load_texts(vocabulary: str) -> TokenTexts:
    return TokenTexts(vocabulary)


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text") -> Column:
    """A column of ``docs``: the token ids of its text, packed as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the text of a vocabulary file in JSON form. Strings of special tokens in a text
    become those tokens; nothing is added at either end. Null and empty texts, and texts of white
    space alone, have no ids (an empty value, never null).
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec(shared.value)
        for batch in batches:
            yield pa.array([codec.encode(text.as_py()) for text in batch], pa.binary())

    return packed(F.col(text_col))


def decode(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """The text of packed token ids, as :func:`encode` gives them: tokens with their marks, one
    space between two. Null and empty ids give an empty text; every id must be one of the vocabulary's."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def unpacked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = load_texts(shared.value)
        for batch in batches:
            parts = [texts.decode(batch.slice(i, ROWS)) for i in range(0, len(batch), ROWS)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return unpacked(ids)
