"""Arrow batches of a partition sorted by a key, handed on in runs of whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Tables that never cut a group, with the rows at which each group begins and ends. Batches
    are sorted by their first column, an integer without nulls; a group may span batches."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.asarray(batch.column(0))
        table = pa.Table.from_batches([batch])
        if held and key[0] != held[0].column(0)[0].as_py():
            yield _cut(held)
            held = []
        last = int(np.searchsorted(key, key[-1]))
        if last:
            yield _cut([*held, table.slice(0, last)])
            held = []
        held.append(table.slice(last))
    if held:
        yield _cut(held)


def _cut(tables: list[pa.Table]) -> tuple[pa.Table, list[tuple[int, int]]]:
    table = pa.concat_tables(tables).combine_chunks()
    cuts = np.flatnonzero(np.diff(np.asarray(table.column(0)))) + 1
    return table, list(zip([0, *cuts.tolist()], [*cuts.tolist(), table.num_rows]))
