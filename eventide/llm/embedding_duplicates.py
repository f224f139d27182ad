"""Near-duplicate vectors: spherical k-means cells, blocked cosine products, one kept per group."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import whole_groups
from eventide.llm.graphs import connected_components, join_split
from eventide.sources.tables_io import materialize

COSINE = 0.95
CELL = 5000             # vectors a cell is meant to hold
MAX_CELLS = 4096        # bounds the broadcast centres; fuller cells are split in blocks
SAMPLE_PER_CELL = 16    # vectors for each cell in the sample that fits the centres
BLOCK = 5000            # vectors of one cell that a task holds from either side
TILE = 1000             # rows of one matrix product
ROUNDS = 8


def unit_rows(values: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1 in double precision."""
    flat = np.asarray(values.flatten(), dtype=np.float64)
    rows = flat.reshape(len(values), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # very small and large ones keep their direction
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = ROUNDS) -> np.ndarray:
    """Unit centres of at most ``cells`` groups of unit ``rows``; each centre is the direction of
    the sum of its members. Cells that lose all members keep their centre."""
    centres = np.unique(rows[np.linspace(0, len(rows) - 1, min(cells, len(rows))).astype(int)], axis=0)
    for _ in range(rounds):
        home = (rows @ centres.T).argmax(axis=1)
        order = np.argsort(home, kind="stable")
        start = np.flatnonzero(np.concatenate(([True], np.diff(home[order]) > 0)))
        total = np.add.reduceat(rows[order], start)
        size = np.linalg.norm(total, axis=1)
        fine = size > 1e-9
        centres[home[order][start][fine]] = total[fine] / size[fine, None]
    return centres


def _cells(centres: np.ndarray, cosine: float):
    """Each vector goes to its nearest centre a, and as a guest to every earlier centre b that may
    be nearest to a vector within the linking angle: those with x.(a - b) <= sin(angle) |a - b|.
    So the two ends of every link meet in exactly one cell."""
    reach = math.sqrt(1 - cosine * cosine)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 2048):
                part = batch.slice(k, 2048)
                near = unit_rows(part.column(1)) @ centres.T
                home = near.argmax(axis=1)
                own = near[np.arange(len(home)), home]
                visits = own[:, None] - near <= reach * apart[home] + 1e-9
                visits &= np.arange(len(centres)) < home[:, None]
                guest, cell = np.nonzero(visits)
                row = np.concatenate((np.arange(len(home)), guest))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate((home, cell)).astype(np.int32)),
                        pa.array(np.arange(len(row)) >= len(home)),
                        *(column.take(pa.array(row)) for column in part.columns),
                    ],
                    ["cell", "guest", "id", "vector", "copies"],
                )

    return assign


def _linked(rows: np.ndarray, others: np.ndarray, cosine: float) -> np.ndarray:
    out = np.empty((len(rows), len(others)), bool)
    for k in range(0, len(rows), TILE):
        np.greater_equal(rows[k : k + TILE] @ others.T, cosine, out=out[k : k + TILE])
    return out


def _roots(linked: np.ndarray, ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that links lead to, for each row and each column."""
    root, other_root = ids.copy(), others.copy()
    new, other_new = np.ones(len(ids), bool), np.ones(len(others), bool)
    for first in range(len(ids)):
        if not new[first]:
            continue
        rows, columns, step = [first], [], np.array([first])
        new[first] = False
        while len(step):
            step = np.flatnonzero(linked[step].any(axis=0) & other_new)
            other_new[step] = False
            columns.extend(step)
            step = np.flatnonzero(linked[:, step].any(axis=1) & new)
            new[step] = False
            rows.extend(step)
        least = min(ids[rows].min(), others[columns].min()) if columns else ids[first]
        root[rows], other_root[columns] = least, least
    return root, other_root


def _compare(cosine: float):
    names = ["id", "links", "root"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per linked vector of a bucket: how many vectors it links with there, and the smallest
        id that links within the bucket lead to. Left rows meet right rows, or each other where
        a bucket has left rows only."""
        for table, groups in whole_groups(batches):
            for a, b in groups:
                part = table.slice(a, b - a).combine_chunks()
                left = np.asarray(part["left"])
                ids, copies = np.asarray(part["id"]), np.asarray(part["copies"])
                rows = unit_rows(pa.concat_arrays(part["vector"].chunks))
                alone = left.all()
                right = left if alone else ~left
                linked = _linked(rows[left], rows[right], cosine)
                if alone:
                    np.fill_diagonal(linked, False)
                some, other = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                if not len(some):
                    continue
                linked = linked[np.ix_(some, other)]
                x, y = ids[left][some], ids[right][other]
                root, other_root = _roots(linked, x, y)
                yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(linked @ copies[right][other]), pa.array(root)], names)
                if not alone:
                    yield pa.RecordBatch.from_arrays([pa.array(y), pa.array(copies[left][some] @ linked), pa.array(other_root)], names)

    return compare


# Blocks of a cell that a row meets: (kind, first block, second block, whether it stands left).
MEETINGS = """
    if(guest,
       transform(sequence(0, homes - 1), i -> struct(1 as kind, block as p, i as q, true as left)),
       concat(
         transform(sequence(0, homes - 1),
                   i -> struct(0 as kind, least(block, i) as p, greatest(block, i) as q, block <= i as left)),
         transform(slice(sequence(0, guests), 1, guests),
                   i -> struct(1 as kind, i as p, block as q, false as left))))
"""


def embedding_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE
) -> DataFrame:
    """One row for each vector: (id_col, n_links, component_id, kept).

    Two vectors are linked if their cosine in double precision is at least ``cosine`` (above 0);
    n_links counts the vectors linked directly, component_id is the smallest id that links lead
    to, and that vector is kept. Vectors that are null, empty, all zero or hold null or
    non-finite numbers link with nothing, nor do vectors of different lengths. Rows with a null
    id are left out; repeated rows count as vectors of their own under one id. Ids are long.

    Equal vectors are counted and compared once. Centres are fitted on a sample of
    SAMPLE_PER_CELL vectors for each cell; links do not depend on it, only speed does.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    sound = F.expr(
        "coalesce(forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x <> 0), false)"
    )
    vectors = materialize(vectors.select("id", F.when(sound, F.col("vector")).alias("vector")), "vectors")
    valid = vectors.where("vector is not null")
    first = materialize(
        valid.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).select("id", "vector", "copies"),
        "distinct-vectors",
    )
    found = None
    for length, count in sorted(first.groupBy(F.size("vector")).count().collect()):
        same = first.where(F.size("vector") == length)
        cells = min(MAX_CELLS, -(-count // CELL))
        sample = same.orderBy(F.xxhash64("id")).limit(cells * SAMPLE_PER_CELL).select("vector").toArrow()
        centres = spherical_kmeans(unit_rows(pa.concat_arrays(sample["vector"].chunks)), cells)
        kind = same.schema["vector"].dataType.simpleString()
        assigned = same.mapInArrow(_cells(centres, cosine), f"cell int, guest boolean, id long, vector {kind}, copies long")
        sizes = assigned.groupBy("cell").agg(
            F.ceil(F.count_if(~F.col("guest")) / BLOCK).cast("int").alias("homes"),
            F.ceil(F.count_if("guest") / BLOCK).cast("int").alias("guests"),
        ).where("homes > 0")
        met = (
            assigned.join(F.broadcast(sizes), "cell")  # at most MAX_CELLS rows
            .withColumn("block", F.pmod(F.xxhash64("id"), F.when(F.col("guest"), F.col("guests")).otherwise(F.col("homes"))).cast("int"))
            .withColumn("met", F.explode(F.expr(MEETINGS)))
            .select(F.xxhash64("cell", "met.kind", "met.p", "met.q").alias("bucket"), "met.left", "id", "copies", "vector")
        )
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        part = met.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(
            _compare(cosine), "id long, links long, root long"
        )
        found = part if found is None else found.unionByName(part)
    if found is None:
        joined = first.select("vector", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    else:
        found = materialize(found, "vector-links")
        components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        joined = (
            first.join(links, "id", "left").join(components, "id", "left")
            .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        )
    linked = join_split(valid, joined, "vector").select("id", "n_links", "component_id")
    alone = vectors.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
