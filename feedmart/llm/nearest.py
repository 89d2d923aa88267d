"""Exact search for the highest inner products with an M-tree, best nodes first.

An inner product orders vectors like a distance once every stored vector gets one more
coordinate that brings all to the same length: d(q, x)^2 = |q|^2 + M^2 - 2 q.x, where M is the
longest length and queries have 0 there.  In this metric the vectors are dealt out to the nearest
of some routing objects, which themselves hang on fewer ones when there are many.  A node keeps
its covering radius, and inside it lie pages of near vectors with a pivot, a covering radius and
the pivot's distance to the routing object.

A query first searches the node next to it.  Its results there say how near another node must
come to hold better ones, and by the triangle inequality only nodes that may are searched
then.  There it visits pages from the nearest on; the stored distances rule out most distances
to pivots, and covering radii rule out whole pages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.texts import use_small_batches
from feedmart.llm.vector_blocks import Scan, is_finite, scan_blocks, whole_matrix
from feedmart.session import checkpoint_root

NODE_ROWS, MOST_NODE_ROWS = 4_096, 65_536  # in a node of a small and of a large table
FEW_NODES, MOST_NODES = 256, 65_536  # so many routing objects on a level, and in all
PAGE_ROWS = 128
QUERY_BLOCK = 1_024
NODE_QUERIES = 50_000  # that one task takes for a node; more are shared out over copies of it
PART_BITS = COPY_BITS = 16


def _lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """``rows`` with the coordinate that brings their squared length to ``longest``."""
    return np.c_[rows, np.sqrt(np.maximum(longest - (rows**2).sum(axis=1), 0))]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _pages(rows: np.ndarray, ids: np.ndarray, route: np.ndarray) -> Iterator[dict]:
    """Pages of near vectors: the rest's farthest from the routing object draws its nearest ones."""
    to_route = _distances(rows, route[None])[:, 0]
    left = np.argsort(-to_route, kind="stable")
    while len(left):
        near = _distances(rows[left[:1]], rows[left])[0]
        chosen = np.argsort(near, kind="stable")[:PAGE_ROWS]
        page = left[chosen]
        yield {"pivot": rows[left[0]], "radius": near[chosen].max(), "parent": to_route[left[0]], "rows": rows[page], "ids": ids[page]}
        left = np.delete(left, chosen)


def search_node(pages: list[dict], route: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of the ``k`` best in this node per query; -inf where there are fewer.

    ``floor`` is a score that each query's k-th best surely reaches.
    """
    lifted = np.c_[queries, np.zeros(len(queries))]
    squared = (lifted**2).sum(axis=1) + (route**2).sum()  # every stored vector is as long as the route
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    to_route = _distances(lifted, route[None])[:, 0]
    slack = 1e-6 * np.sqrt(squared) + 1e-6
    order = np.argsort([np.median(np.abs(to_route - p["parent"])) - p["radius"] for p in pages], kind="stable")
    for page in (pages[i] for i in order):
        reach = np.sqrt(np.maximum(squared - 2 * np.maximum(scores[:, -1], floor), 0)) + page["radius"] + slack
        open_ = np.flatnonzero(np.abs(to_route - page["parent"]) <= reach)  # without a new distance
        open_ = open_[_distances(lifted[open_], page["pivot"][None])[:, 0] <= reach[open_]]
        if not len(open_):
            continue
        products = queries[open_] @ page["rows"][:, :-1].T
        products[query_ids[open_, None] == page["ids"]] = -np.inf
        ids = np.broadcast_to(page["ids"], products.shape)
        both, both_ids = np.c_[scores[open_], products], np.c_[found[open_], ids]
        best = np.lexsort((both_ids, -both), axis=1)[:, :k]
        scores[open_] = np.take_along_axis(both, best, axis=1)
        found[open_] = np.take_along_axis(both_ids, best, axis=1)
    return scores, found


@dataclass
class Tree:
    """The routing objects; ``above`` gives each one's parent, one of the first ``FEW_NODES``."""

    routes: np.ndarray
    longest: float

    def __post_init__(self) -> None:
        self.parents = self.routes[:FEW_NODES]
        self.above = _distances(self.routes, self.parents).argmin(axis=1)
        self.above[: len(self.parents)] = np.arange(len(self.parents))

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(routing object, distance) that each row descends to."""
        parent = _distances(rows, self.parents).argmin(axis=1)
        route, distance = np.zeros(len(rows), np.int64), np.zeros(len(rows))
        for p in np.unique(parent):
            mine, children = np.flatnonzero(parent == p), np.flatnonzero(self.above == p)
            to_children = _distances(rows[mine], self.routes[children])
            best = to_children.argmin(axis=1)
            route[mine], distance[mine] = children[best], to_children[np.arange(len(mine)), best]
        return route, distance

    def to_routes(self, queries: np.ndarray) -> np.ndarray:
        return _distances(np.c_[queries, np.zeros(len(queries))], self.routes)

    def within_reach(self, queries: np.ndarray, distances: np.ndarray, floors: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, routing object) for each node that may hold a score of at least the query's floor.

        ``distances`` lead from queries to routing objects; nodes without rows have radius -1.
        """
        squared = (queries**2).sum(axis=1) + self.longest
        reach = np.sqrt(np.maximum(squared - 2 * floors, 0)) + 1e-6 * np.sqrt(squared) + 1e-6
        return np.nonzero((distances <= reach[:, None] + radii) & (radii >= 0))


def _open_node(tree: Tree, width: int, scale: int, k: int, rows: pa.Table) -> Scan:
    route = tree.routes[rows["route"][0].as_py()]
    pages = list(_pages(_lifted(whole_matrix(rows["vector"], width, scale), tree.longest), rows["id"].to_numpy(), route))

    def scan(asked: pa.Table) -> pa.Table:
        found = []
        for at in range(0, len(asked), QUERY_BLOCK):
            part = asked.slice(at, QUERY_BLOCK)
            ids = part["id"].to_numpy()
            scores, best = search_node(pages, route, whole_matrix(part["vector"], width, scale), ids, part["floor"].to_numpy(), k)
            real = np.isfinite(scores)
            found.append(pa.table({"query_id": np.repeat(ids, k)[real.ravel()], "vec_id": best[real], "score": scores[real].astype(np.int64)}))
        return pa.concat_tables(found)

    return scan


def _shared_out(nodes: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both with a column ``block``: nodes that many queries ask are copied, so that no block gets many more than ``NODE_QUERIES``."""
    busy = asked.groupBy("node").count().where(F.col("count") > NODE_QUERIES)
    busy = busy.select("node", F.ceil(F.col("count") / NODE_QUERIES).alias("copies")).checkpoint()
    block = lambda copy: (F.shiftleft("node", COPY_BITS) + copy).alias("block")
    copies = F.coalesce("copies", F.lit(1))
    nodes = nodes.join(busy, "node", "left").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
    asked = asked.join(busy, "node", "left").withColumn("copy", F.pmod(F.xxhash64("id"), copies))
    return nodes.select("id", "vector", "route", block(F.col("copy"))), asked.select("id", "vector", "floor", block(F.col("copy")))


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products among ``vectors``.

    Components count as floor(scale * x); sums must stay below 2^53 to be exact.  A query never
    finds rows with its own id; equal scores go to the smaller id.  Null vectors and ids, and
    vectors with null or non-finite components take no part.  Shorter vectors end in zeros.
    Rows that repeat an id are candidates each, but only the one with the smallest vector asks.
    Empty tables give no rows, and other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    use_small_batches(spark)

    def usable(rows: DataFrame) -> DataFrame:
        complete = F.col(id_column).isNotNull() & is_finite(F.col(vector_column))
        return rows.where(complete).select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))

    stored, asked = usable(vectors), usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale).cast("double"), F.lit(2.0)))
    size = stored.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width"), F.max(squared).alias("longest")).first()
    if not size["rows"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width, longest = max(size["width"], 1), size["longest"]
    count = min(MOST_NODES, max(min(FEW_NODES, size["rows"] // NODE_ROWS), size["rows"] // MOST_NODE_ROWS) + 1)
    sample = stored.where(F.pmod(F.xxhash64("id", "vector"), F.lit(size["rows"])) < 2 * count + 8).select("vector").toArrow()
    sample = _lifted(whole_matrix(sample["vector"], width, scale), longest)
    different = np.random.default_rng(1).permutation(np.unique(sample, axis=0))[:count]
    tree = Tree(different if len(different) else np.zeros((1, width + 1)), longest)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_matrix(pa.chunked_array([batch["vector"]]), width, scale)
            nearest, distance = tree.nearest(_lifted(rows, longest))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(nearest), pa.array(distance)], ["id", "vector", "route", "distance"])

    vector_type = stored.schema["vector"].dataType.simpleString()
    routed = stored.mapInArrow(route, f"id long, vector {vector_type}, route long, distance double").checkpoint()
    radii, parts = np.full(len(tree.routes), -1.0), np.ones(len(tree.routes), np.int64)
    for r in routed.groupBy("route").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("rows")).collect():  # one per node
        radii[r["route"]], parts[r["route"]] = r["radius"], -(-r["rows"] // (4 * max(NODE_ROWS, size["rows"] // count)))
    # A node with very many rows, such as copies of one vector, is stored in parts.
    parts_of_route = F.get(F.split(F.lit(",".join(map(str, parts))), ",").cast("array<bigint>"), F.col("route").cast("int"))
    node = F.shiftleft("route", PART_BITS) + F.pmod(F.xxhash64("id", "vector"), parts_of_route)
    nodes = routed.select("id", "vector", "route", node.alias("node"))

    def send(first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Each query with the first part of the node next to it, or with all others that may hold better scores."""

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at_once = max(1, (1 << 22) // len(radii))
            for batch in (b.slice(at, at_once) for b in batches for at in range(0, len(b), at_once)):
                rows = whole_matrix(pa.chunked_array([batch["vector"]]), width, scale)
                distances = tree.to_routes(rows)
                next_to = np.where(radii >= 0, distances, np.inf).argmin(axis=1)
                query, to, part = np.arange(len(rows)), next_to, np.zeros(len(rows), np.int64)
                if not first:
                    query, to = tree.within_reach(rows, distances, batch["floor"].to_numpy(), radii)
                    many = parts[to]
                    part = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                    query, to = np.repeat(query, many), np.repeat(to, many)
                    new = (to != next_to[query]) | (part > 0)
                    query, to, part = query[new], to[new], part[new]
                asking = batch.take(pa.array(query, pa.int64()))
                columns = [asking["id"], asking["vector"], asking["floor"], pa.array((to << PART_BITS) + part, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "floor", "node"])

        return work

    schema, found = f"id long, vector {vector_type}, floor double, node long", "query_id long, vec_id long, score long"
    open_node = lambda rows: _open_node(tree, width, scale, k, rows)
    search = lambda asked, first: scan_blocks(*_shared_out(nodes, asked.mapInArrow(send(first), schema)), open_node, found)
    near = search(asked.withColumn("floor", F.lit(-1e300)), True).checkpoint()
    known = near.groupBy("query_id").agg(F.when(F.count("score") == k, F.min("score")).cast("double").alias("floor"))
    others = asked.join(known, F.col("id") == F.col("query_id"), "left").select("id", "vector", F.coalesce("floor", F.lit(-1e300)).alias("floor"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return near.union(search(others, False)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
