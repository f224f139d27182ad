"""Near-duplicate documents by order MinHash over five-word shingles.

Several minimum hashes of a text's shingles, kept in the order in which the shingles stand in
the text, make one key; texts that agree in content and order share keys. Texts sharing a key
are compared in full by a banded alignment of their words, and linked if 0.8 of the longer one's
words stand in the other in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import whole_groups
from eventide.llm.graphs import connected_components, join_split, one_row_each
from eventide.llm.words import MIX, chunks, hash_words, mix, split_words
from eventide.sources.tables_io import materialize

WORDS = 5          # words in a shingle
SIMILARITY = 0.8   # words shared in order, over the words of the longer text
SKETCHES = 20      # keys for each text
MINIMA = 2         # shingles in a key: with every tenth word changed, a pair misses every key once in 50
BLOCK = 500_000    # shingles of one bucket that a task holds from either side
PLACE = np.uint64((1 << 32) - 1)   # more than a column of texts can hold
NONE = ~np.uint64(0)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, text by text, and where each text begins. A shingle that repeats
    within its text is labelled with its occurrence number, so no hash comes twice in a text.
    Texts of one to four words have one shingle, texts without words none."""
    codes, distinct, first = split_words(texts)
    words = hash_words(distinct)[codes]
    length = np.diff(first)
    count = np.where(length >= WORDS, length - WORDS + 1, np.minimum(length, 1))
    begin = np.concatenate(([0], np.cumsum(count)))
    text = np.repeat(np.arange(len(count)), count)
    padded = np.concatenate((words, np.zeros(WORDS, np.uint64)))
    rolled = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        rolled = mix(rolled + padded[k : k + len(words)] + np.uint64(k + 1))
    short = np.flatnonzero((length > 0) & (length < WORDS))
    for i in short:  # must not look into the next text
        value = np.zeros(1, np.uint64)
        for w in words[first[i] : first[i + 1]]:
            value = mix(value + w + np.uint64(1))
        rolled[first[i]] = value[0]
    out = rolled[np.arange(begin[-1]) + (first[:-1] - begin[:-1])[text]]
    return _label(out, text), begin


def _label(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    own = mix(hashes ^ mix(text.astype(np.uint64)))
    ordered = np.sort(own)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return hashes
    at = np.flatnonzero(np.isin(own, repeated))
    at = at[np.argsort(own[at], kind="stable")]
    start = np.flatnonzero(np.concatenate(([True], own[at][1:] != own[at][:-1])))
    number = np.arange(len(at)) - np.repeat(start, np.diff(np.append(start, len(at))))
    later = number > 0
    hashes[at[later]] = mix(hashes[at[later]] + number[later].astype(np.uint64) * MIX)
    return hashes


def sketch(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """SKETCHES keys for each text: for each of as many hash functions, the MINIMA smallest
    shingles in text order. Rows of texts without shingles stay 0."""
    keys = np.zeros((len(begin) - 1, SKETCHES), np.uint64)
    full = np.flatnonzero(np.diff(begin))
    if not len(full):
        return keys
    start = begin[:-1][full]
    place = (np.arange(begin[-1]) - np.repeat(start, np.diff(begin)[full])).astype(np.uint64)
    for j in range(SKETCHES):
        seed = np.array([j + 1], np.uint64) * MIX
        order = (mix(hashes + seed) & ~PLACE) | place
        found = []
        for _ in range(MINIMA):
            least = np.minimum.reduceat(order, start)
            real = least != NONE
            at = np.where(real, (least & PLACE).astype(np.int64), -1)
            order[(start + at)[real]] = NONE
            found.append(at)
        key = np.repeat(seed, len(full))
        for at in np.sort(np.array(found), axis=0):
            key = np.where(at >= 0, mix(key + hashes[start + np.maximum(at, 0)]), key)
        keys[full, j] = key
    return keys


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in chunks(batch.column(1)):
            hashes, begin = shingles(texts)
            keys = sketch(hashes, begin).astype(np.int64)
            filled = np.diff(begin) > 0
            offsets = np.concatenate(([0], np.cumsum(filled * SKETCHES))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(done, len(texts)),
                    batch.column(2).slice(done, len(texts)),
                    pa.array(np.diff(begin)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[filled].ravel())),
                ],
                ["id", "digest", "n", "keys"],
            )
            done += len(texts)


def similar(a: list[int], b: list[int], threshold: float = SIMILARITY) -> bool:
    """Whether the longest run of words that both texts have in the same order, gaps allowed, makes up
    ``threshold`` of the longer text. Only words whose places lie within the band that this many
    differences can reach are aligned.

    One bit for each place in ``a``; a bit is cleared where the run grows by one, a word of ``b`` at a time.
    """
    need = threshold * max(len(a), len(b)) - 1e-9
    band = int(max(len(a), len(b)) - need) + 1
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    whole, near = (1 << len(a)) - 1, (1 << 2 * band + 1) - 1
    open_places = whole
    for j, word in enumerate(b):
        match = places.get(word, 0) & (near << j - band if j > band else near >> band - j)
        if match:
            match &= open_places
            open_places = (open_places + match | open_places - match) & whole
    return len(a) - open_places.bit_count() >= need


def link_bucket(ids: np.ndarray, sides: np.ndarray, words: np.ndarray, begin: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the similar texts of one bucket: enough to join them, at most one fewer
    than texts. With two sides, only pairs across them are compared. Texts are aligned only if they
    have enough words in common in any order."""
    n = len(ids)
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    length = np.diff(begin)
    text = np.repeat(np.arange(n), length)
    hashes = _label(words.copy(), text)
    order = np.argsort(hashes, kind="stable")
    fresh = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))
    group = np.empty(len(hashes), np.int64)
    group[order] = np.cumsum(fresh) - 1
    start = np.append(np.flatnonzero(fresh), len(hashes))
    holders = text[order]
    two = sides.min() != sides.max()
    links = []
    for y in range(n - 1):
        own = group[begin[y] : begin[y + 1]]
        size = start[own + 1] - start[own]
        own, size = own[size > 1], size[size > 1]
        if not len(own):
            continue
        into = np.arange(size.sum()) + np.repeat(start[own] - np.concatenate(([0], np.cumsum(size)[:-1])), size)
        shared = np.bincount(holders[into], minlength=n)[y + 1 :]
        close = shared >= SIMILARITY * np.maximum(length[y], length[y + 1 :]) - 1e-9
        if two:
            close &= sides[y + 1 :] != sides[y]
        for x in (np.flatnonzero(close) + y + 1).tolist():
            a, b = find(x), find(y)
            if a != b and similar(words[begin[y] : begin[y + 1]].tolist(), words[begin[x] : begin[x + 1]].tolist()):
                root[max(a, b)] = min(a, b)
                links.append((int(ids[y]), int(ids[x])))
    return links


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the buckets of rows (bucket, side, id, text)."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    for table, groups in whole_groups(batches):
        ids, sides = np.asarray(table["id"]), np.asarray(table["side"])
        codes, distinct, begin = split_words(pa.concat_arrays(table["text"].chunks))
        words = hash_words(distinct)[codes]
        links: list[tuple[int, int]] = []
        for a, b in groups:
            if b - a > 1:
                part = words[begin[a] : begin[b]]
                links += link_bucket(ids[a:b], sides[a:b], part, begin[a : b + 1] - begin[a])
        yield pa.RecordBatch.from_pydict({"a": [x for x, _ in links], "b": [x for _, x in links]}, schema)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each distinct id: (id_col, class_id, kept).

    Texts are in one class if a chain of links at a similarity of SIMILARITY joins them; class_id
    is the smallest id of the class and that document is kept. Equal texts are always one class,
    empty ones too. A null text is alone in its class. Rows with a null id are left out; of rows
    that repeat an id with different texts, the text that sorts first counts. Ids are long.

    Equal texts are reduced to one before anything is compared. Texts meet in the buckets of
    their keys; a bucket with more shingles than a task should hold is split in blocks, and every
    two blocks meet, so no pair is left out whatever the size of a bucket. Buckets with the same
    members are compared once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    docs = one_row_each(docs, "id", "text")
    texts = docs.where("text is not null")
    sketched = materialize(
        texts.select("id", "text", F.md5("text").alias("digest"))
        .mapInArrow(_sketch_batches, "id long, digest string, n long, keys array<long>"),
        "sketches",
    )
    first = sketched.groupBy("digest").agg(F.min_by(F.struct("id", "n", "keys"), "id").alias("d")).select("digest", "d.*")
    first = materialize(first, "distinct-texts")

    members = first.select("id", "n", F.explode("keys").alias("key"))
    buckets = (
        members.groupBy("key")
        .agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("total"), F.min("id").alias("least"),
             F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("stamp"))
        .where("size > 1")
        .groupBy("size", "total", "least", "stamp").agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("total") / BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int")
    met = (
        members.join(buckets, "key")
        .withColumn("side", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "side", F.xxhash64("key", F.least("side", "other"), F.greatest("side", "other")).alias("bucket"))
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    compared = (
        met.join(texts, "id").select("bucket", "side", "id", "text")
        .repartition(partitions, "bucket").sortWithinPartitions("bucket", "id")
        .mapInArrow(_link_batches, "a long, b long")
    )
    near = connected_components(compared)

    joined = first.select("digest", F.col("id").alias("first")).join(
        near.withColumnRenamed("id", "first"), "first", "left"
    ).select("digest", F.coalesce("component", "first").alias("class_id"))
    found = join_split(sketched.select("id", "digest"), joined, "digest").select("id", "class_id")
    alone = docs.where("text is null").select("id", F.col("id").alias("class_id"))
    return (
        found.unionByName(alone)
        .select(F.col("id").alias(id_col), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))
    )
