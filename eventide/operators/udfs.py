"""User functions for logic that column expressions cannot state.

* :func:`vectorized` - a map, predicate or key function over whole Arrow batches
  (pandas Series in, Series out), not row by row;
* :func:`table_function` / :func:`flat_map` - one row in, zero or more rows out, as a Python
  table function joined laterally to its input;
* :func:`pairwise_reducer` - a grouped aggregate folding each group's values with a binary
  function, for combiners that are associative and commutative (order-dependent folds belong
  in an ordered array expression, see :func:`eventide.operators.windows.ordered_average_fold`);
* :func:`reduce_by_key` - the same fold with a partial step before the shuffle, for groups of any size.
"""

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_HELD = 100_000   # keys whose values a task folds before it hands them on


def vectorized(fn: Callable[[pd.Series], pd.Series], return_type: str):
    """A scalar pandas UDF: ``fn`` receives a batch of values as a Series."""
    return F.pandas_udf(fn, return_type)


def table_function(emit: Callable[[object], Iterable[tuple]], schema: str):
    """A Python table function whose rows for an input value are ``emit(value)``."""

    class Emit:
        def eval(self, value):
            yield from emit(value)

    return F.udtf(Emit, returnType=schema)


def flat_map(df: DataFrame, fn, column: str) -> DataFrame:
    """Each row of ``df`` joined with the rows ``fn`` emits for its ``column``."""
    return df.lateralJoin(fn(F.col(column).outer()))


def pairwise_reducer(fn: Callable[[object, object], object], return_type: str) -> Callable[[Column], Column]:
    """A grouped-aggregate pandas UDF reducing a group's non-null values with ``fn(a, b)``.

    Spark runs it after shuffling the group's values to one task (there is no partial step
    for Python aggregates), so prefer built-in aggregates where one exists.
    """

    def reduce_values(values: pd.Series) -> object:
        present = values.dropna().tolist()
        return functools.reduce(fn, present) if present else None

    reduce_values.__annotations__ = {"values": pd.Series, "return": object}
    return F.pandas_udf(reduce_values, return_type)


def reduce_by_key(df: DataFrame, keys: Sequence[str], value: str, fn: Callable[[object, object], object]) -> DataFrame:
    """Per ``keys``, the non-null values of ``value`` folded with ``fn(a, b)``, which must be associative and
    commutative and give a value of the same type. Groups without values are left out.

    Every task folds its own rows first, so a hot key sends one value from each task rather than its rows;
    after the shuffle, these are folded as they come by. No group is ever held in memory.
    """
    rows = df.select(*keys, value).where(F.col(value).isNotNull())

    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folded: dict[tuple, object] = {}
        for batch in batches:
            *key_columns, values = (column.to_pylist() for column in batch.columns)
            for key, x in zip(zip(*key_columns), values):
                folded[key] = fn(folded[key], x) if key in folded else x
            if len(folded) > KEYS_HELD:
                yield _records(folded.items(), batch.schema)
                folded = {}
        if folded:
            yield _records(folded.items(), batch.schema)

    def finally_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = total = schema = None
        for batch in batches:
            done, schema = [], batch.schema
            *key_columns, values = (column.to_pylist() for column in batch.columns)
            for new, x in zip(zip(*key_columns), values):
                if new == key:
                    total = fn(total, x)
                else:
                    if key is not None:
                        done.append((key, total))
                    key, total = new, x
            if done:
                yield _records(done, schema)
        if key is not None:
            yield _records([(key, total)], schema)

    partial = rows.mapInArrow(partly, rows.schema)
    return partial.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(finally_, rows.schema)


def _records(folded: Iterable[tuple[tuple, object]], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*((*key, value) for key, value in folded))
    return pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(columns, schema)], schema=schema)
