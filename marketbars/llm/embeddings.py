"""Near-duplicate embeddings: int8 tile products with error bounds, full precision only where they leave doubt."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from marketbars.llm.components import connected_components, forest_roots

#: Distinct vectors that a tile holds on average, rows of a tile compared at once, pairs recomputed at once.
TILE_ROWS = 4096
BLOCK_ROWS = 256
PAIRS_AT_ONCE = 1 << 16
#: More than the rounding of single-precision products of unit vectors.
ROUNDING = 1e-5


@dataclass
class Tile:
    """Vectors of one group, exact and as int8 levels. ``error`` bounds the length of what quantising took from the unit vector."""

    exact: np.ndarray
    lengths: np.ndarray
    levels: np.ndarray
    step: np.ndarray
    error: np.ndarray
    rounded_length: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Tile:
        exact = vectors.astype(np.float64)
        lengths = np.sqrt((exact * exact).sum(1))
        unit = exact / lengths[:, None]
        step = np.abs(unit).max(1) / 127
        levels = np.rint(unit / step[:, None]).astype(np.int8)
        rounded = levels * step[:, None]
        error, length = (np.sqrt((x * x).sum(1)) for x in (unit - rounded, rounded))
        return cls(exact, lengths, levels, step, error, length)

    def near(self, rows: slice, other: Tile, least: float) -> np.ndarray:
        """Which pairs of ``rows`` with all of ``other`` have a cosine of at least ``least`` in double precision.

        For unit vectors u, v and their rounded forms, the products differ by
        at most ``|u - u'| |v'| + |v - v'|``. Pairs that this bound decides
        are not computed again.
        """
        product = self.levels[rows].astype(np.float32) @ other.levels.astype(np.float32).T
        product *= self.step[rows, None].astype(np.float32)
        product *= other.step.astype(np.float32)
        bound = np.outer(self.error[rows], other.rounded_length) + other.error + ROUNDING
        sure = product - bound >= least
        i, j = np.nonzero((product + bound >= least) & ~sure)
        for at in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[at : at + PAIRS_AT_ONCE], j[at : at + PAIRS_AT_ONCE]
            left = a + rows.start
            cosine = np.einsum("ij,ij->i", self.exact[left], other.exact[b]) / (self.lengths[left] * other.lengths[b])
            sure[a, b] = cosine >= least
        return sure


def compare(left: Tile, right: Tile | None, weights: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For the vectors of both tiles in a row: summed weights of those linked, and the first one reachable in the tiles.

    Without ``right``, ``left`` is compared with itself.
    """
    offset = len(left.exact) if right else 0
    other = right or left
    total = offset + len(other.exact)
    linked, root = np.zeros(total, np.int64), np.arange(total)
    for start in range(0, len(left.exact), BLOCK_ROWS):
        near = left.near(slice(start, start + BLOCK_ROWS), other, least)
        if not right:
            own = np.arange(len(near))
            near[own, own + start] = False
        i, j = np.nonzero(near)
        i, j = i + start, j + offset
        np.add.at(linked, i, weights[j])
        if right:
            np.add.at(linked, j, weights[i])
        root = forest_roots(total, np.concatenate([np.arange(total), i]), np.concatenate([root, j]))
    return linked, root


def _usable(vector: str) -> F.Column:
    """Not null, every component finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(
    vectors: DataFrame, least_cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label"
) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row.

    Rows are linked if ``group_col`` is equal and not null, the vectors have
    the same number of components and their cosine in double precision is at
    least ``least_cosine``. Vectors that are null, zero or hold a null or
    non-finite component link with nothing. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest id reachable, and
    ``kept`` marks the row with that id. Equal vectors are compared once. Rows
    with a null id take no part and come back with no links.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(group_col).alias("g"), F.col(vector_col).cast("array<double>").alias("v"))
    linkable = F.col("id").isNotNull() & F.col("g").isNotNull() & _usable("v")
    rows = rows.withColumns({"v": F.when(linkable, F.col("v")), "g": F.when(linkable, F.col("g"))}).checkpoint()
    classes = rows.where("v is not null").groupBy("g", "v").agg(F.min("id").alias("class"), F.count("*").alias("copies")).checkpoint()
    sizes = classes.groupBy("g", F.size("v").alias("d")).agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles")).checkpoint()
    tiled = classes.withColumn("d", F.size("v")).join(sizes, ["g", "d"]).withColumn("tile", F.pmod(F.xxhash64("class"), F.col("tiles")))
    first = tiled.select("*", F.explode(F.sequence("tile", F.col("tiles") - 1)).alias("second")).withColumnRenamed("tile", "first")
    second = tiled.select("*", F.explode(F.sequence(F.lit(0).cast("long"), "tile")).alias("first")).withColumnRenamed("tile", "second")
    names = ["class", "copies", "v"]
    key = ["g", "d", "first", "second"]
    id_type = rows.schema["id"].dataType
    schema = T.StructType([T.StructField("class", id_type), T.StructField("linked", T.LongType()), T.StructField("root", id_type)])

    def run(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        same = key[2] == key[3]
        table = left if same else pa.concat_tables([left, right])
        tiles = [Tile.of(t["v"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)) for t in ((left,) if same else (left, right)) if t.num_rows]
        if len(tiles) < 2 - same:  # a tile that drew no vectors
            return pa.table([pa.array([], f.type) for f in (table.schema.field("class"), pa.field("n", pa.int64()), table.schema.field("class"))], names=schema.names)
        linked, root = compare(tiles[0], None if same else tiles[1], table["copies"].to_numpy(), least_cosine)
        found = np.flatnonzero(linked)
        return pa.table([table["class"].take(found), pa.array(linked[found]), table["class"].take(root[found])], names=schema.names)

    sides = [side.select(*key, *names).toDF(*key, *names).groupBy(*key) for side in (first, second)]
    pairs = sides[0].cogroup(sides[1]).applyInArrow(run, schema).checkpoint()
    linked = pairs.groupBy("class").agg(F.sum("linked").alias("linked"))
    roots = connected_components(pairs.select("class", "root")).withColumnRenamed("node", "class")
    results = classes.join(linked, "class", "left").join(roots, "class", "left")
    results = results.select(
        "g", "v", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class").alias("component_id")
    ).checkpoint()
    out = rows.join(results, ["g", "v"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
