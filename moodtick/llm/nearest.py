"""Approximate nearest neighbours: a hierarchical navigable small-world graph for each shard.

Vectors are dealt into shards of bounded size. A shard's graph has layers with ever fewer vectors;
each layer is one flat array of neighbours, a row for each vector. Points are inserted in batches,
and a batch searches the graph side by side. The graphs are written as a table. Queries come in
blocks, every pair of a block and a shard is a task of its own, and the results of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodtick import session
from moodtick.llm import tables

SHARD_ROWS = 8192
#: Queries that a shard's graph is sent along with; a task searches for ``SIDE_BY_SIDE`` of them at a time.
QUERY_ROWS = 8192
SIDE_BY_SIDE = 1024
#: More pairs of blocks and shards than this share their tasks.
MOST_TASKS = 20_000
LINKS = 12
BREADTH = 64


class Graph:
    """Unit vectors, the neighbours of each in each layer (-1: none), and a vector of the top layer."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], top: int):
        self.vectors, self.layers, self.top = vectors, layers, top

    def search(self, queries: np.ndarray, starts: np.ndarray, layer: int, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors found for each query, best first, and their similarities (-inf: none)."""
        n, links = len(queries), self.layers[layer]
        every = np.arange(n)
        found = np.full((n, breadth), -1)
        near = np.full((n, breadth), -np.inf, np.float32)
        opened = np.ones((n, breadth), bool)
        found[:, 0], opened[:, 0] = starts, False
        near[:, 0] = np.einsum("qd,qd->q", self.vectors[starts], queries)
        seen = np.zeros((n, len(self.vectors)), bool)
        seen[every, starts] = True
        step = min(4, breadth)
        while len(every):
            waiting = np.where(opened[every], -np.inf, near[every])
            chosen = np.argpartition(-waiting, step - 1, axis=1)[:, :step] if step < breadth else np.argsort(-waiting, axis=1)
            usable = np.take_along_axis(waiting, chosen, 1) > -np.inf
            active = usable.any(axis=1)
            every, chosen, usable = every[active], chosen[active], usable[active]
            if not len(every):
                break
            opened[every[:, None], chosen] = True
            ahead = np.where(usable[:, :, None], links[found[every[:, None], chosen]], -1).reshape(len(every), -1)
            ahead.sort(axis=1)
            fresh = (ahead >= 0) & ~seen[every[:, None], ahead]
            fresh[:, 1:] &= ahead[:, 1:] != ahead[:, :-1]
            seen[np.repeat(every, fresh.sum(axis=1)), ahead[fresh]] = True
            close = np.full(ahead.shape, -np.inf, np.float32)
            at = np.nonzero(fresh)[0]
            close[fresh] = np.einsum("nd,nd->n", self.vectors[ahead[fresh]], queries[every[at]])
            both = np.concatenate([near[every], close], axis=1)
            best = np.argsort(-both, axis=1, kind="stable")[:, :breadth]
            near[every] = np.take_along_axis(both, best, 1)
            found[every] = np.take_along_axis(np.concatenate([found[every], np.where(fresh, ahead, -1)], axis=1), best, 1)
            opened[every] = np.take_along_axis(np.concatenate([opened[every], ~fresh], axis=1), best, 1)
        return found, near

    def nearest(self, queries: np.ndarray, breadth: int = BREADTH, down_to: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Descends from the top layer and searches broadly in the last one."""
        starts = np.full(len(queries), self.top)
        for layer in range(len(self.layers) - 1, down_to, -1):
            starts = self.search(queries, starts, layer, 1)[0][:, 0]
        return self.search(queries, starts, down_to, breadth)


def diverse(vectors: np.ndarray, candidates: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row's candidates (best first): those nearer to the row's vector than to
    any chosen before, then the nearest of the others."""
    points = vectors[candidates]
    between = points @ points.transpose(0, 2, 1)
    chosen = np.zeros(candidates.shape, bool)
    for i in range(candidates.shape[1]):
        blocked = (chosen[:, :i] & (between[:, i, :i] > near[:, i, None])).any(axis=1)
        chosen[:, i] = ~blocked & (near[:, i] > -np.inf) & (chosen.sum(axis=1) < most)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
    return np.where(np.take_along_axis(near, order, 1) > -np.inf, np.take_along_axis(candidates, order, 1), -1)


def connect(graph: Graph, layer: int, new: np.ndarray, candidates: np.ndarray, near: np.ndarray) -> None:
    """Links new vectors to their candidates, and these back to them."""
    links = graph.layers[layer]
    width = links.shape[1]
    ahead = diverse(graph.vectors, candidates, near, width // 2)
    links[new, : ahead.shape[1]] = ahead
    source, target = np.repeat(new, ahead.shape[1])[ahead.ravel() >= 0], ahead.ravel()[ahead.ravel() >= 0]
    close = np.einsum("nd,nd->n", graph.vectors[source], graph.vectors[target])
    order = np.lexsort((-close, target))
    source, target = source[order], target[order]
    touched, first = np.unique(target, return_index=True)
    rank = np.arange(len(target)) - first[np.searchsorted(touched, target)]
    back = np.full((len(touched), width), -1)
    kept = rank < width
    back[np.searchsorted(touched, target[kept]), rank[kept]] = source[kept]
    every = np.sort(np.concatenate([links[touched], back], axis=1), axis=1)
    every[:, 1:][every[:, 1:] == every[:, :-1]] = -1
    close = np.where(every >= 0, np.einsum("nkd,nd->nk", graph.vectors[every], graph.vectors[touched]), -np.inf)
    best = np.argsort(-close, axis=1, kind="stable")
    links[touched] = diverse(graph.vectors, np.take_along_axis(every, best, 1), np.take_along_axis(close, best, 1), width)


def build(vectors: np.ndarray, seed: int = 7) -> Graph:
    """A graph over unit vectors; each higher layer holds one in ``LINKS`` of the vectors below."""
    n = len(vectors)
    level = np.floor(-np.log(np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
    level[0] = max(level.max(), 0)
    layers = [np.full((n, 2 * LINKS if layer == 0 else LINKS), -1) for layer in range(level[0] + 1)]
    graph = Graph(vectors, layers, 0)
    done = 1
    while done < n:
        batch = np.arange(done, min(n, done + max(1, min(done, 512))))
        for layer in range(len(layers)):
            new = batch[level[batch] >= layer]
            if not len(new):
                break
            found, near = graph.nearest(vectors[new], BREADTH if layer == 0 else LINKS, layer)
            inside = vectors[new] @ vectors[new].T  # a batch does not find its own members in the graph
            np.fill_diagonal(inside, -np.inf)
            found, near = np.concatenate([found, np.broadcast_to(new, inside.shape)], axis=1), np.concatenate([near, inside], axis=1)
            best = np.argsort(-near, axis=1, kind="stable")[:, : 3 * LINKS]
            connect(graph, layer, new, np.take_along_axis(found, best, 1), np.take_along_axis(near, best, 1))
        done += len(batch)
    return graph


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is a vector with finite components, one of them at least not zero."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.coalesce(sound, F.lit(False)) & F.exists("embedding", lambda x: x != 0))


def index(vectors: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The graphs: a row for each shard, with its vectors, its ids and its flat neighbour arrays.

    Equal vectors are one point of the graph, which holds their ``k`` + 1 smallest ids: no result
    can need more of them. A shard has about ``shard_rows`` points.
    """
    session.ship_library()
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    points = usable(vectors).select("vec_id", "embedding").withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
    points = tables.written(points.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "points")
    shards = -(-points.count() // shard_rows)
    dealt = points.withColumns({"size": F.size("embedding"), "shard": F.pmod(F.xxhash64("embedding"), F.lit(max(1, shards)))})

    def graph_of(table: pa.Table) -> pa.Table:
        table = table.sort_by([("first", "ascending")])
        original = np.array(table.column("embedding").to_pylist(), np.float64)
        graph = build((original / np.linalg.norm(original, axis=1, keepdims=True)).astype(np.float32))
        return pa.table({"size": table.column("size")[:1], "shard": table.column("shard")[:1], "points": [table.num_rows], "top": [graph.top], "vectors": [original.tobytes()],
                         "ids": [table.column("ids").to_pylist()], "layers": [[layer.astype(np.int32).tobytes() for layer in graph.layers]]})

    # A task for each graph: by size alone, small shards would be put together.
    built = dealt.withColumn("first", F.col("ids")[0]).repartition(max(1, shards), "size", "shard").groupBy("size", "shard").applyInArrow(
        graph_of, "size int, shard long, points long, top long, vectors binary, ids array<array<long>>, layers array<binary>")
    return tables.written(built, "graphs")


def search(graphs: DataFrame, queries: DataFrame, k: int = 5, breadth: int = 3 * BREADTH, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank from 1, vec_id and cosine score.

    Every block of about ``query_rows`` queries meets every shard. Scores are computed in double precision from the
    original vectors; ties go to the smaller vec_id, and a query is no candidate of its own.
    Queries and vectors of different lengths have no angle and do not meet.
    """
    session.ship_library()
    asked = usable(queries).select("vec_id", "embedding", F.size("embedding").alias("size"))
    blocks = max(1, -(-asked.count() // query_rows))
    shards = 1 + int(graphs.agg(F.max("shard")).first()[0] or 0)
    asked = asked.groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    pair, tasks = ["size", "shard", "block"], min(blocks * shards, MOST_TASKS)
    sent = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))).repartition(tasks, *pair)
    met = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).repartition(tasks, *pair)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                points = np.frombuffer(row["vectors"], np.float64).reshape(row["points"], -1)
                points = points / np.linalg.norm(points, axis=1, keepdims=True)
                graph = Graph(points.astype(np.float32), [np.frombuffer(x, np.int32).reshape(row["points"], -1) for x in row["layers"]], row["top"])
                wanted = np.array([q["embedding"] for q in row["queries"]], np.float64)
                wanted /= np.linalg.norm(wanted, axis=1, keepdims=True)
                parts = [graph.nearest(wanted[i : i + SIDE_BY_SIDE].astype(np.float32), breadth) for i in range(0, len(wanted), SIDE_BY_SIDE)]
                found, near = (np.concatenate(part) for part in zip(*parts))
                results = []
                for i, query in enumerate(row["queries"]):
                    hits = found[i][near[i] > -np.inf]
                    scores = np.einsum("nd,d->n", points[hits], wanted[i]).tolist()
                    each = [(-s, v) for s, hit in zip(scores, hits.tolist()) for v in row["ids"][hit] if v != query["vec_id"]]
                    results += [(query["vec_id"], v, -s) for s, v in sorted(each)[:k]]
                yield pa.RecordBatch.from_pylist([dict(zip(("query_id", "vec_id", "score"), r)) for r in results],
                                                 pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = sent.join(met, pair).mapInArrow(run, "query_id long, vec_id long, score double")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
