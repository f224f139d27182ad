"""Which tokens of two vocabularies stand for the same text, and in how many documents they do.

Both tokenizers cut the same bytes. Byte offsets at which both have a token end divide a text into
groups, and every token of one vocabulary is linked to every token of the other in its group. The
links are kept the way a search index keeps words: for each pair of tokens and each block of
documents, the set of documents that hold the pair, as a compressed bitmap. Blocks share no
document, so a pair's documents are counted by adding up the sizes of its sets, and the same sets
then carry the pair's count back to the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.llm.batches import whole_groups
from eventide.llm.encodings import load_encoding
from eventide.sources.tables_io import materialize

BLOCK_DOCS = 1 << 13         # documents of a block at most
MOST_TIMES = (1 << 10) - 1   # occurrences of a link that one number holds; more take several
BLOCK_LINKS = 3_000_000      # distinct links from which a block is full
CHUNK_BYTES = 2_000_000      # text from which documents are aligned together

MEASURES = "place int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTINGS = "a int, b int, weight long, n_docs int, docs binary"


class Aligner:
    """Both tokenizers, with the number of bytes of every token."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        import sentencepiece

        self.a = load_encoding(byte_vocabulary)
        self.a_size = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.max_token_value + 1)], np.int64)

        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.b_size = np.array(list(map(len, self.b_bytes)), np.int64)
        # Text of every id with what follows it: another token of its side, the other side, or a new group.
        self.names = np.array([f"{i}{sign}" for i in range(max(len(self.a_size), len(self.b_size))) for sign in ",|;"], "S")

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both sides; none if the text is empty or either side's bytes are not its own."""
        if not text:
            return [], []
        a, b = self.a.encode_ordinary(f" {text}"), self.b.encode(text)
        whole = f" {text}".encode()
        same = b"".join(map(self.b_bytes.__getitem__, b)) == whole and self.a.decode_bytes(a) == whole
        return (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[str], np.ndarray]:
        """Number of tokens, groups and links of each text and the checksum of its groups; then the
        links: pair, text and number of occurrences in one number."""
        found = [self.tokens(text) for text in texts]
        n_a, n_b = (np.array([len(x[side]) for x in found], np.int64) for side in (0, 1))
        a, b = (np.concatenate([np.array(x[side], np.int64) for x in found]) for side in (0, 1))
        # The texts stand one after the other, so every text ends with a group of its own.
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_count, b_count = np.bincount(a_group), np.bincount(b_group)
        text_of = np.repeat(np.arange(len(texts)), n_a)[a_last]   # of each group
        n_groups = np.bincount(text_of, minlength=len(texts))
        n_links = np.zeros(len(texts), np.int64)
        np.add.at(n_links, text_of, a_count * b_count)

        # Groups in writing: all its ids of one side, then those of the other.
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + (np.cumsum(b_count) - b_count)[a_group]] = a * 3 + a_last
        names[np.arange(len(b)) + np.cumsum(a_count)[b_group]] = b * 3 + 2 * b_last
        written, at, sums = self.names[names], 0, []
        for n in (n_a + n_b).tolist():
            text = written[at:at + n].tobytes().translate(None, b"\0")[:-1]
            sums.append(hashlib.sha256(text).hexdigest() if n else "")
            at += n

        # Every distinct id of one side with every distinct id of the other, group by group.
        (a_group, a, a_times), (b_group, b, b_times) = _distinct(a_group, a), _distinct(b_group, b)
        b_count = np.bincount(b_group, minlength=len(text_of))
        many = b_count[a_group]
        left = np.repeat(np.arange(len(a)), many)
        right = np.arange(len(left)) + np.repeat((np.cumsum(b_count) - b_count)[a_group] - (np.cumsum(many) - many), many)
        keys = (a[left] * len(self.b_size) + b[right]) * BLOCK_DOCS + text_of[a_group][left]
        times = a_times[left] * b_times[right]
        parts = (times + MOST_TIMES - 1) // MOST_TIMES
        if len(parts) and parts.max() > 1:
            rest = times - (parts - 1) * MOST_TIMES
            keys, times = np.repeat(keys, parts), np.full(parts.sum(), MOST_TIMES)
            times[np.cumsum(parts) - 1] = rest
        return [n_a, n_b, n_groups, n_links], sums, keys * (MOST_TIMES + 1) + times


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    key, times = np.unique(group << 32 | ids, return_counts=True)
    return key >> 32, key & 0xFFFFFFFF, times


@lru_cache(maxsize=1)
def load_aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def pack_sets(starts: np.ndarray, members: np.ndarray) -> pa.Array:
    """Compressed bitmaps, one for each start; ``members`` are the places set in each, ascending. A
    bitmap is kept as its runs of zeros: seven bits of a length in each byte, the highest bit if more follow."""
    gaps = np.diff(members, prepend=-1) - 1
    gaps[starts] = members[starts]
    size = 1 + (gaps >= 1 << 7) + (gaps >= 1 << 14)
    ends = np.cumsum(size)
    data = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(3):
        more = size > k
        data[(ends - size)[more] + k] = gaps[more] >> 7 * k & 127 | (size[more] > k + 1) << 7
    offsets = np.append((ends - size)[starts], len(data)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def unpack_sets(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row of each member of the packed bitmaps, and its place. Null rows have none."""
    offsets = np.frombuffer(sets.buffers()[1], np.int32)[sets.offset:sets.offset + len(sets) + 1]
    if offsets[0] == offsets[-1]:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    data = np.frombuffer(sets.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.int64)
    first = np.flatnonzero(np.append(True, data[:-1] < 128))
    nth = np.arange(len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
    steps = np.add.reduceat((data & 127) << 7 * nth, first) + 1
    rows = np.searchsorted(offsets - offsets[0], first, side="right") - 1
    total = np.cumsum(steps)
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    before = (total - steps)[starts]
    return rows, total - 1 - np.repeat(before, np.diff(np.append(starts, len(rows))))


def _postings(links: np.ndarray, n_b: int) -> Iterator[dict[str, pa.Array]]:
    """Rows of a block's postings: first every pair's documents, which count once, then for each binary
    digit of the links beyond one the documents that have it."""
    links = np.sort(links)
    keys, times = links // (MOST_TIMES + 1), links % (MOST_TIMES + 1)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, beyond = keys[first], np.add.reduceat(times, first) - 1 if len(first) else times
    pairs, places = keys // BLOCK_DOCS, keys % BLOCK_DOCS
    for digit in range(-1, int(beyond.max(initial=0)).bit_length()):
        chosen = slice(None) if digit < 0 else (beyond >> digit & 1).astype(bool)
        pair, place = pairs[chosen], places[chosen]
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        if len(starts):
            yield {
                "a": pa.array(pair[starts] // n_b, pa.int32()), "b": pa.array(pair[starts] % n_b, pa.int32()),
                "weight": pa.array(np.full(len(starts), 1 << max(digit, 0)), pa.int64()),
                "n_docs": pa.array(np.diff(np.append(starts, len(pair))) if digit < 0 else np.zeros(len(starts)), pa.int32()),
                "docs": pack_sets(starts, place),
            }


def token_alignment(docs: DataFrame, byte_vocabulary: str, piece_model: bytes, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its tokens of either vocabulary, groups and links, how many links join a
    token to its most frequent partner, and the documents that hold each link, added up.

    ``byte_vocabulary`` is the text of a byte-level vocabulary file in JSON form, ``piece_model`` the
    content of a sentence-piece model with byte fallback. Null and empty texts, and those that a
    tokenizer changes, have zeros and an empty checksum. Rows that repeat an id count as documents
    of their own; a null id stays null. Other columns are left out.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((byte_vocabulary, piece_model))
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = kept.schema["id"].dataType.simpleString()
    schema = StructType.fromDDL(f"block long, document struct<id {id_type}, {MEASURES}>, posting struct<{POSTINGS}>")
    types = to_arrow_schema(schema)

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(*shared.value)
        block, filled, links = TaskContext.get().partitionId() << 32, 0, []

        def rows(name: str, columns: dict[str, pa.Array]) -> pa.RecordBatch:
            kind = types.field(name).type
            count = len(next(iter(columns.values())))
            values = {name: pa.StructArray.from_arrays([columns[f.name].cast(f.type) for f in kind], fields=list(kind)),
                      "block": pa.array(np.full(count, block), pa.int64())}
            return pa.RecordBatch.from_arrays([values.get(f.name, pa.nulls(count, f.type)) for f in types], schema=types)

        def flush() -> Iterator[pa.RecordBatch]:
            if links:
                for columns in _postings(np.concatenate(links), len(aligner.b_size)):
                    yield rows("posting", columns)

        for batch in batches:
            for chunk in _chunks(batch):
                if filled + chunk.num_rows > BLOCK_DOCS or sum(map(len, links)) > BLOCK_LINKS:
                    yield from flush()
                    block, filled, links = block + 1, 0, []
                counts, sums, found = aligner.align(chunk.column("text").to_pylist())
                yield rows("document", {
                    "id": chunk.column("id"), "place": pa.array(np.arange(filled, filled + chunk.num_rows), pa.int32()),
                    **{name: pa.array(x, pa.int64()) for name, x in zip(("n_a", "n_b", "n_groups", "n_links"), counts)},
                    "groups_sha256": pa.array(sums, pa.string()),
                })
                links.append(found + filled * (MOST_TIMES + 1))
                filled += chunk.num_rows
        yield from flush()

    stored = materialize(kept.mapInArrow(invert, schema), "token-alignment")
    postings = stored.where("posting IS NOT NULL").select("block", "posting.*")
    counts = postings.groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy("a"))
    scored = postings.drop("n_docs").join(counts.select("a", "b", "count", best.alias("best")), ["a", "b"])
    documents = stored.where("document IS NOT NULL").select("block", "document")
    returned = scored.select("block", "weight", "docs", "count", "best").unionByName(documents, allowMissingColumns=True)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches):
            for start, end in groups:
                yield _scores(table.slice(start, end - start))

    result = f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    found = returned.repartition("block").sortWithinPartitions("block").mapInArrow(score, result)
    return found.withColumnRenamed("id", id_col)


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of about CHUNK_BYTES of text each, and at least one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _scores(block: pa.Table) -> pa.RecordBatch:
    """The documents of one block with what its postings add up to."""
    columns = {name: block.column(name).combine_chunks() for name in block.column_names}
    numbers = {name: pc.fill_null(columns[name].cast(pa.int64()), 0).to_numpy(zero_copy_only=False)
               for name in ("weight", "count", "best")}
    rows, places = unpack_sets(columns["docs"])
    document = columns["document"].filter(columns["document"].is_valid())
    fields = dict(zip([f.name for f in document.type], document.flatten()))
    at = fields.pop("place").to_numpy()
    n_best, count_sum = np.zeros((2, BLOCK_DOCS), np.int64)
    np.add.at(n_best, places, (numbers["weight"] * numbers["best"])[rows])
    np.add.at(count_sum, places, (numbers["weight"] * numbers["count"])[rows])
    sums = fields.pop("groups_sha256")
    fields |= {"n_best": pa.array(n_best[at]), "count_sum": pa.array(count_sum[at]), "groups_sha256": sums}
    return pa.RecordBatch.from_pydict(fields)
