"""Exact search for the vectors with the largest inner products, as a join over Voronoi cells.

A further component brings all data vectors to one length, and is 0 for queries; the largest inner
products then belong to the nearest points. A bounded set of data vectors serves as pivots. Each query
falls to its nearest pivot, and each pivot notes its nearest data vectors. By the triangle inequality
these notes bound how far from its pivot a cell's queries can have an answer. Data vectors beyond the
bound of every cell of a query group are not sent to it.

Groups of queries and blocks of data have bounded sizes, also when one cell holds most vectors. Each
task solves one group against one block, and the best answers of the blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Data vectors that serve as centres of cells.
PIVOTS = 64
# Queries of a group and data vectors of a block, on average.
GROUP_QUERIES = 16_384
BLOCK_VECTORS = 8_192
# Scores held in memory at a time.
SCORES = 4_000_000


def top_inner_products(
    data: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """For each query the ``k`` data vectors with the largest inner products, ties to the smaller id.

    Components x are first turned into the whole number ``floor(scale * x)``, so that scores are exact.
    A vector that is shorter than another counts as filled up with zeros. Vectors without an id, null
    vectors and those with a null or non-finite component (or one beyond 64 bits) take no part.

    Returns ``query_id``, ``rank`` (from 1), the id and ``score``; fewer than ``k`` rows if there is less
    data. A data row with the query's id is never its answer. Queries that share an id are answered
    together, by the best ``k`` of their pairs; data rows that share one are answers of their own.
    Other columns have no influence.
    """
    spark, id_type = data.sparkSession, data.schema[id_col].dataType
    sizes = data.select(vector_col).unionByName(queries.select(vector_col)).agg(F.max(F.array_size(vector_col)))
    dims = max(sizes.first()[0] or 0, 1)
    points = _whole_vectors(data, id_col, vector_col, scale, dims).checkpoint()
    facts = points.agg(F.count(F.lit(1)).alias("rows"), F.max("norm").alias("norm")).first()
    pivots = [(r["vector"], r["norm"]) for r in points.orderBy(F.xxhash64("id"), "id", "vector").limit(PIVOTS).collect()]
    if not pivots:
        out = StructType().add("query_id", queries.schema[id_col].dataType).add("rank", "integer").add(id_col, id_type).add("score", "long")
        return spark.createDataFrame([], out)
    space = _Space(dims, facts["norm"], pivots)

    asked = _whole_vectors(queries, id_col, vector_col, scale, dims)
    # Cells are stored with the queries: the bounds hold for the queries that they were taken from.
    asked = asked.mapInArrow(space.cells, StructType([*asked.schema.fields]).add("cell", "integer").add("distance", "double")).checkpoint()
    cells = asked.groupBy("cell").agg(F.count(F.lit(1)).alias("queries"), F.max("distance").alias("radius")).collect()
    noted = points.mapInArrow(space.nearest_of_pivots(k + 1), StructType().add("cell", "integer").add("id", id_type).add("distance", "double"))
    first = Window.partitionBy("cell").orderBy("distance", "id")
    noted = noted.groupBy("cell", "id").agg(F.min("distance").alias("distance")).withColumn("place", F.row_number().over(first))
    space.bound(cells, noted.where(F.col("place") <= k + 1).collect(), k + 1)

    blocks = facts["rows"] // BLOCK_VECTORS + 1
    place = F.element_at(F.lit(space.offsets), F.col("cell") + 1) + F.pmod(
        F.xxhash64("id"), F.greatest(F.element_at(F.lit(space.queries), F.col("cell") + 1), F.lit(1))
    )
    grouped = asked.select(
        F.floor(place / GROUP_QUERIES).alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")).alias("block"),
        "id", "vector", "norm", "cell",
    )
    sent = points.mapInArrow(space.needed, StructType().add("group", "long").add("id", id_type).add("vector", "binary").add("norm", "double"))
    sent = sent.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    found = grouped.groupBy("group", "block").cogroup(sent.groupBy("group", "block")).applyInArrow(
        lambda asked, sent: space.solve(asked, sent, k),
        StructType().add("query_id", queries.schema[id_col].dataType).add("id", id_type).add("score", "long"),
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _whole_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: float, dims: int) -> DataFrame:
    """``id``, ``vector`` (``dims`` whole numbers of 64 bits) and ``norm`` (its squared length)."""

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
            row = np.repeat(np.arange(len(lengths)), lengths)
            column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            values = np.floor(vectors.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False) * scale)
            fits = np.abs(values) < 2.0**63
            whole = np.zeros((len(lengths), dims), dtype=np.int64)
            whole[row[fits], column[fits]] = values[fits]
            good = vectors.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(row, ~fits, len(lengths)) == 0)
            whole = whole[good]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").filter(pa.array(good)), pa.array([v.tobytes() for v in whole], pa.binary()),
                 pa.array((whole.astype(np.float64) ** 2).sum(axis=1))],
                ["id", "vector", "norm"],
            )

    plain = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(F.col("id").isNotNull())
    return plain.mapInArrow(convert, StructType().add("id", rows.schema[id_col].dataType).add("vector", "binary").add("norm", "double"))


class _Space:
    """Distances to the pivots, and what follows from them for cells, groups and data vectors."""

    def __init__(self, dims: int, norm: float, pivots: list[tuple[bytes, float]]) -> None:
        self.dims, self.norm = dims, norm
        self.pivots = self.lifted([p[0] for p in pivots], np.array([p[1] for p in pivots]), data=True)

    def vectors(self, column: Iterable[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(column), dtype=np.int64).reshape(-1, self.dims)

    def lifted(self, column: Iterable[bytes], norms: np.ndarray, data: bool) -> np.ndarray:
        """The vectors with their further component."""
        last = np.sqrt(np.maximum(self.norm - norms, 0)) if data else np.zeros(len(norms))
        return np.column_stack([self.vectors(column), last])

    def distances(self, batch: pa.RecordBatch | pa.Table, data: bool) -> np.ndarray:
        """From each row to each pivot."""
        points = self.lifted(batch.column("vector").to_pylist(), batch.column("norm").to_numpy(), data)
        squares = (points**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * points @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0))

    def cells(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = self.distances(batch, data=False)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(distances.argmin(axis=1), pa.int32()), pa.array(distances.min(axis=1))],
                [*batch.schema.names, "cell", "distance"],
            )

    def nearest_of_pivots(self, n: int):
        """For each pivot the ``n`` nearest ids among the data vectors of its cell, per batch."""

        def note(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                distances = self.distances(batch, data=True)
                near = pd.DataFrame({"cell": distances.argmin(axis=1), "row": np.arange(len(distances)), "distance": distances.min(axis=1)})
                near["id"] = batch.column("id").to_pylist()
                near = near.sort_values("distance").drop_duplicates(["cell", "id"]).groupby("cell").head(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(near["cell"], pa.int32()), batch.column("id").take(pa.array(near["row"])), pa.array(near["distance"])],
                    ["cell", "id", "distance"],
                )

        return note

    def bound(self, cells: list, noted: list, n: int) -> None:
        """Set each cell's ``reach``: no answer to its queries lies further from its pivot.

        From a query of cell i over the pivots i and j to a vector noted by j it is at most the cell's
        radius, the distance of the pivots and the noted distance. The ``n``-th smallest of these sums,
        counting each id once, holds for every query of the cell.
        """
        self.queries, radius = [0] * len(self.pivots), np.zeros(len(self.pivots))
        for cell in cells:
            self.queries[cell["cell"]], radius[cell["cell"]] = cell["queries"], cell["radius"]
        self.offsets = [int(x) for x in np.cumsum([0, *self.queries[:-1]])]
        between = np.sqrt(((self.pivots[:, None] - self.pivots) ** 2).sum(axis=2))
        self.reach = np.full(len(self.pivots), -np.inf)
        for cell in np.flatnonzero(self.queries):
            nearest: dict = {}
            for note in noted:
                far = between[cell, note["cell"]] + note["distance"]
                nearest[note["id"]] = min(far, nearest.get(note["id"], np.inf))
            answers = sorted(nearest.values())[n - 1 : n] or [np.inf]
            # Rounding errors of distances are far below this part of the space's size.
            self.reach[cell] = 2 * radius[cell] + answers[0] + 1e-5 * (np.sqrt(self.norm) + radius.max())
        # Queries are numbered through by cell; a group is a stretch of numbers.
        self.members = [
            [c for c, (at, count) in enumerate(zip(self.offsets, self.queries)) if count and at < start + GROUP_QUERIES and at + count > start]
            for start in range(0, sum(self.queries), GROUP_QUERIES)
        ]

    def needed(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each data vector once for every group that has a cell within reach."""
        for batch in batches:
            within = self.distances(batch, data=True) <= self.reach
            for group, cells in enumerate(self.members):
                part = batch.filter(pa.array(within[:, cells].any(axis=1)))
                yield pa.RecordBatch.from_arrays([pa.array([group] * len(part), pa.int64()), *part.columns], ["group", *part.schema.names])

    def solve(self, asked: pa.Table, sent: pa.Table, k: int) -> pa.Table:
        """The best ``k`` vectors of one block for each query of one group."""
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
        if len(asked) and len(sent):
            sent = sent.sort_by("id")
            # Sums below these limits are exact in floating point; whole numbers are slower.
            peak = np.sqrt(max(asked.column("norm").to_numpy().max(), 1)) * np.sqrt(max(self.norm, 1))
            kind = np.float32 if peak < 2**23 else np.float64 if peak < 2**52 else np.int64
            queries, data = (self.vectors(side.column("vector").to_pylist()).astype(kind) for side in (asked, sent))
            own = _same_ids(asked.column("id"), sent.column("id"))
            within, cells = self.distances(sent, data=True) <= self.reach, asked.column("cell").to_numpy()
            for cell in np.unique(cells):
                rows, columns = np.flatnonzero(cells == cell), np.flatnonzero(within[:, cell])
                for part in np.array_split(rows, len(rows) * len(columns) // SCORES + 1):
                    found.append(_best(queries, data, part, columns, own, k))
        query, vector, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({
            "query_id": asked.column("id").take(pa.array(query)), "id": sent.column("id").take(pa.array(vector)),
            "score": pa.array(score, pa.int64()),
        })


def _same_ids(asked: pa.ChunkedArray, sent: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Both columns as numbers that are equal where the ids are."""
    codes = pd.factorize(np.array(asked.to_pylist() + sent.to_pylist(), dtype=object))[0]
    return codes[: len(asked)], codes[len(asked) :]


def _best(queries: np.ndarray, data: np.ndarray, rows: np.ndarray, columns: np.ndarray, own: tuple[np.ndarray, np.ndarray], k: int):
    """Rows, columns and scores of the ``k`` best columns of each row; the first columns win ties."""
    scores = queries[rows] @ data[columns].T
    lowest = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
    scores[own[0][rows][:, None] == own[1][columns]] = lowest
    least = np.partition(scores, -k, axis=1)[:, -k, None] if len(columns) > k else lowest
    row, column = np.nonzero((scores >= least) & (scores > lowest))
    score = scores[row, column].astype(np.int64)
    order = np.lexsort((column, -score, row))
    row, column, score = row[order], column[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    keep = place < k
    return rows[row[keep]], columns[column[keep]], score[keep]
