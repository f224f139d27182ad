"""Packing documents into training sequences of several permitted lengths by best fit."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.sources.tables_io import materialize

LENGTHS = (1024, 2048, 4096)
OVERHEAD = 16        # what a sequence costs besides its length
WINDOW = 64          # longest sequences that the documents packed together would fill


def best_fit(sizes: np.ndarray, lengths: Sequence[int], overhead: int = OVERHEAD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, place in it, length of the sequence) for pieces of ``sizes`` up to the largest of
    ``lengths``. Pieces go longest first, each where least room is left over. If none has room, a
    sequence is opened at the length that costs least for each token it will hold, judged by the
    shorter pieces still to come and the room already open. In the end every sequence shrinks to
    the shortest length that holds its contents."""
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    falling = sizes[order]
    to_come = np.append(np.cumsum(falling[::-1])[::-1], 0)
    first_within = np.searchsorted(-falling, -np.arange(lengths[-1] + 1))  # first piece no longer than this
    sequence, place = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: dict[int, list[int]] = {}
    rooms = opened = 0       # bit r is set while a sequence has room r; total room
    held: list[int] = []     # contents and opened length of each sequence
    opened_at: list[int] = []
    for at, (piece, size) in enumerate(zip(order.tolist(), falling.tolist())):
        fitting = rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            into = room[left].pop()
            if not room[left]:
                rooms ^= 1 << left
            opened -= size
        else:
            def cost(length: int) -> float:
                rest = length - size
                filling = max(0, int(to_come[max(at + 1, first_within[rest])]) - opened)
                return (length + overhead) / (size + min(rest, filling))

            left = min((n for n in lengths if n >= size), key=cost)
            into = len(held)
            held.append(0)
            opened_at.append(left)
            opened += left - size
        sequence[piece], place[piece] = into, held[into]
        held[into] += size
        if left > size:
            room.setdefault(left - size, []).append(into)
            rooms |= 1 << (left - size)
    final = np.array(lengths)[np.searchsorted(lengths, held)] if held else np.zeros(0, np.int64)
    return sequence, place, final[sequence] if held else final


def pack(
    docs: DataFrame, tokens: Column, id_col: str = "doc_id", lengths: Sequence[int] = LENGTHS, order: Sequence[str] = (),
) -> DataFrame:
    """One row for each piece of a document: (id_col, piece, start, end, sequence, place, length).

    ``tokens`` is a document's length in tokens of the model to be trained. Documents longer than
    the largest of ``lengths`` are cut in pieces of that length and a rest; start and end are token
    places in the document, place is where the piece stands in its sequence, and
    length the permitted length of that sequence. Documents without tokens have one row without a
    sequence. Rows that repeat are packed as often as they come.

    Documents are packed with their neighbours, as many as fill WINDOW sequences, and sequences are
    numbered by where their longest piece stands among the documents. So an order that mixes
    sources carries over: read by number, no document is further from its place than a window.
    That order is the one of the columns ``order``; without them, documents keep the order they
    have in their partition and nothing is shuffled.
    """
    most = max(lengths)
    sized = docs.select(F.col(id_col).alias("id"), F.coalesce(tokens, F.lit(0)).cast("long").alias("n"), *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)])
    if order:  # stored tables are not read back in order
        partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sized = materialize(sized, "document-lengths")  # else tokens are counted again to find the ranges
        order = sized.columns[2:]
        sized = sized.repartitionByRange(partitions, *order).sortWithinPartitions(*order).select("id", "n")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        for ids, n in _windows(batches, WINDOW * most):
            count = np.maximum(-(-n // most), 1)
            doc = np.repeat(np.arange(len(n)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * most
            end = np.minimum(start + most, n[doc])
            some = end > start
            sequence, place, length = (np.zeros(len(doc), np.int64) for _ in range(3))
            into, place[some], length[some] = best_fit((end - start)[some], lengths)
            longest = into[place[some] == 0]
            number = np.empty(len(longest), np.int64)
            number[longest] = np.arange(len(longest))
            sequence[some] = number[into]
            columns = [ids.take(pa.array(doc)), pa.array(piece), pa.array(start), pa.array(end)]
            columns += [pa.array(x, mask=~some) for x in (sequence + base, place, length)]
            base += int(sequence.max(initial=0)) + 1
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "end", "sequence", "place", "length"])

    kind = sized.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece long, start long, end long, sequence long, place long, length long"
    return sized.mapInArrow(packed, schema).withColumnRenamed("id", id_col)


def _windows(batches: Iterator[pa.RecordBatch], volume: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and tokens of neighbouring rows, cut after the row that makes up ``volume`` tokens; rows
    without tokens count as one."""
    held: list[pa.RecordBatch] = []
    missing = volume
    for batch in batches:
        upto = np.cumsum(np.maximum(np.asarray(batch.column(1)), 1))
        done = before = 0
        while done < batch.num_rows:
            end = int(np.searchsorted(upto, before + missing)) + 1
            held.append(batch.slice(done, end - done))
            if end > batch.num_rows:
                missing -= int(upto[-1]) - before
                break
            yield _joined(held)
            held, missing = [], volume
            done, before = end, int(upto[end - 1])
    if held:
        yield _joined(held)


def _joined(held: list[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
    table = pa.Table.from_batches(held).combine_chunks()
    return pa.concat_arrays(table.column(0).chunks), np.asarray(table.column(1))
