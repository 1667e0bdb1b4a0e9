"""Near-duplicate vectors by NN-descent: a neighbour graph that improves itself.

The graph starts from vectors that stand together when sorted by the signs of
random projections. In each round every vector introduces its neighbours to each
other, and whoever finds a closer one takes it into its list, until a round finds
hardly any new link. A list full of links is too short to tell them all, so lists
are then enlarged to the vector's whole linked group, compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeblend.llm.components import connected_components
from treeblend.session import Workspace
from treeblend.sources.tables import read_table

ORDERS = 12
SIGN_BITS = 32
WINDOW = 4
LIST_SIZE = 10
MEETING_ROWS = 64
NEW_EACH = 4
MOST_ROUNDS = 6
BLOCK_ROWS = 1024
EDGES = "u long, v long, cosine float"


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups the stored embeddings that have a cosine of 0.9 or more."""
    return linked_vectors(read_table(spark, folder, "embeddings"), 0.9)


def linked_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``, which has vec_id and embedding.

    Vectors are linked when their cosine in double precision is ``least`` or more.
    A vector that is null, empty or zero, or that holds a null or a non-finite
    number, links with nothing, and so does one without vec_id. Vectors of
    different lengths never link. Equal vectors are one to the search and count as
    links of each other.
    """
    space = Workspace(vectors.sparkSession, "neighbours")
    points = space.store(vectors.select("vec_id", "embedding").mapInArrow(packed, "vec_id long, vector binary"), "points")
    usable = points.where("vector is not null and vec_id is not null")
    distinct = space.store(usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct")
    groups = linked_groups(distinct, least, space)
    found = space.store(enlarged(distinct.join(groups, "id"), least), "enlarged")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "label"), space)
    classes = distinct.join(counts, "id", "left").join(components, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return points.join(classes, "vector", "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles, null where one cannot have a cosine."""
    for batch in batches:
        rows = []
        for values in batch.column(1):
            x = None if not values.is_valid or values.values.null_count else values.values.to_numpy(zero_copy_only=False).astype(np.float64)
            rows.append(x.tobytes() if x is not None and len(x) and np.isfinite(x).all() and x.any() else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["vec_id", "vector"])


def unit(vectors: list[bytes], kind: type = np.float32) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(kind)


def linked_groups(distinct: DataFrame, least: float, space: Workspace) -> DataFrame:
    """(id, component) of the vectors with links.

    A list full of links may hide links to other groups. Vectors with such lists
    search again, each only outside its own group, until no groups are joined.
    """
    links = space.store(neighbour_links(distinct.withColumn("label", F.col("id")), least, space), "near")
    groups = space.store(connected_components(links, space), "groups")
    full = links.groupBy("u").count().where(F.col("count") >= LIST_SIZE).select(F.col("u").alias("id"))
    crowded = space.store(distinct.select("id", "vector").join(full, "id"), "crowded")
    while groups.join(crowded, "id").select("component").distinct().count() > 1:
        more = space.store(neighbour_links(crowded.join(groups.withColumnRenamed("component", "label"), "id"), least, space), "near")
        if more.isEmpty():
            break
        groups = space.store(connected_components(groups.union(more), space), "groups")
    return groups


def neighbour_links(distinct: DataFrame, least: float, space: Workspace) -> DataFrame:
    """Pairs of neighbours with different labels found to be about ``least`` alike, from rounds that run until few new ones turn up."""
    bound = least - 1e-4
    placed = distinct.select("id", "vector", "label").mapInArrow(sorted_codes, "dims int, order int, code long, id long, vector binary, label long")
    keys = ["dims", "order", "code", "id"]
    first = placed.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(window_edges, EDGES)
    graph = space.store(best_lists(first), "graph")
    before = graph.where(F.col("cosine") >= bound).count()
    for _ in range(MOST_ROUNDS):
        meetings = introductions(graph, distinct).repartition("center").sortWithinPartitions("center")
        graph, last = space.store(best_lists(graph.union(meetings.mapInArrow(met_edges, EDGES))), "graph"), graph
        space.discard(last)
        now = graph.where(F.col("cosine") >= bound).count()
        if now <= before * 1.001:
            break
        before = now
    return graph.where(F.col("cosine") >= bound).select("u", "v")


def best_lists(edges: DataFrame) -> DataFrame:
    """The closest neighbours of each vector; what is gathered for one is a few lists long."""
    best = F.slice(F.sort_array(F.collect_set(F.struct("cosine", "v")), asc=False), 1, LIST_SIZE)
    return edges.groupBy("u").agg(best.alias("best")).select("u", F.explode("best").alias("e")).select("u", "e.v", "e.cosine")


def introductions(graph: DataFrame, distinct: DataFrame) -> DataFrame:
    """(center, id, worst, vector): each vector goes to its neighbours and to those that list it."""
    worst = graph.groupBy("u").agg(F.min("cosine").alias("worst")).withColumnRenamed("u", "id")
    pairs = graph.select(F.explode(F.array(F.struct(F.col("u").alias("center"), F.col("v").alias("id")), F.struct(F.col("v").alias("center"), F.col("u").alias("id")))).alias("p"))
    # Single precision halves what is sent; links are confirmed on the full vectors later.
    halves = distinct.select("id", "vector", "label").join(worst, "id").mapInArrow(single_precision, "id long, worst float, vector binary, label long")
    return pairs.select("p.*").distinct().join(halves, "id").select("center", "id", "worst", "vector", "label")


def single_precision(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [unit([v])[0].tobytes() for v in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3), pa.array(rows, pa.binary()), batch.column(2)], ["id", "worst", "vector", "label"])


def sorted_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector once for each order, with the signs of that order's projections as its code."""
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    for batch in batches:
        ids, vectors = np.array(batch.column(0).to_pylist(), np.int64), batch.column(1).to_pylist()
        labels = np.array(batch.column(2).to_pylist(), np.int64)
        sizes = np.array([len(v) // 8 for v in vectors])
        for dims in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == dims)
            x = unit([vectors[k] for k in rows.tolist()])
            planes = np.random.default_rng(dims).standard_normal((dims, ORDERS * SIGN_BITS)).astype(np.float32)
            signs = (x @ planes > 0).reshape(len(rows), ORDERS, SIGN_BITS)
            codes = (signs.astype(np.int64) << np.arange(SIGN_BITS)).sum(axis=2)
            singles = [row.tobytes() for row in x]
            for order in range(ORDERS):
                columns = [[dims] * len(rows), [order] * len(rows), codes[:, order], ids[rows], singles, labels[rows]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["dims", "order", "code", "id", "vector", "label"])


def edge_batch(u: np.ndarray, v: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64()), pa.array(cosine, pa.float32())], ["u", "v", "cosine"])


def window_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges both ways between each vector and those next to its run of equal labels in an order."""
    tail: list[tuple] = []
    for batch in batches:
        rows = tail + list(zip(*(batch.column(k).to_pylist() for k in (0, 1, 3, 4, 5))))
        groups = [(r[0], r[1]) for r in rows]
        bounds = [0, *(k for k in range(1, len(rows)) if groups[k] != groups[k - 1]), len(rows)]
        for a, b in zip(bounds, bounds[1:]):
            ids = np.array([r[2] for r in rows[a:b]], np.int64)
            x = np.frombuffer(b"".join(r[3] for r in rows[a:b]), np.float32).reshape(b - a, -1) if b > a else np.zeros((0, 1), np.float32)
            labels = np.array([r[4] for r in rows[a:b]], np.int64)
            starts = np.concatenate([[0], np.flatnonzero(labels[1:] != labels[:-1]) + 1])
            ends = np.append(starts[1:], b - a)
            begin, end = np.repeat(starts, ends - starts), np.repeat(ends, ends - starts)
            at = np.arange(b - a)
            for k in range(WINDOW if b > a else 0):
                # The last of a run is found from the next run.
                for other, wanted in ((begin - 1 - k, begin > k), (end + k, (end + k < b - a) & (at < end - 1))):
                    i = at[wanted]
                    j = other[wanted]
                    i, j = i[labels[i] != labels[j]], j[labels[i] != labels[j]]
                    cosine = np.einsum("ij,ij->i", x[i], x[j])
                    yield edge_batch(np.concatenate([ids[i], ids[j]]), np.concatenate([ids[j], ids[i]]), np.tile(cosine, 2))
        run = len(rows) - 1
        while run > 0 and rows[run - 1][4] == rows[-1][4]:
            run -= 1
        tail = rows[max(0, run - WINDOW) : max(0, run)] + rows[max(0, run, len(rows) - WINDOW) :]


def met_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """New edges among the vectors that meet at each center, at most MEETING_ROWS of them at a time."""
    left: tuple | None = None
    for batch in batches:
        now = tuple(batch.column(k).to_pylist() for k in range(5))
        now = now if left is None else tuple(a + b for a, b in zip(left, now))
        centers = np.array(now[0])
        edges = np.flatnonzero(centers[1:] != centers[:-1]) + 1
        cut = int(edges[-1]) if len(edges) else 0
        cut = cut if len(centers) - cut < 8 * MEETING_ROWS else len(centers)
        yield from meetings([0, *edges[edges < cut].tolist(), cut], now)
        left = tuple(c[cut:] for c in now)
    if left is not None:
        yield from meetings([0, len(left[0])], left)


def meetings(bounds: list[int], rows: tuple) -> Iterator[pa.RecordBatch]:
    found = []
    for low, high in zip(bounds, bounds[1:]):
        for a in range(low, high, MEETING_ROWS):
            b = min(a + MEETING_ROWS, high)
            if b - a < 2:
                continue
            ids, worst = np.array(rows[1][a:b], np.int64), np.array(rows[2][a:b], np.float32)
            x = np.frombuffer(b"".join(rows[3][a:b]), np.float32).reshape(b - a, -1)
            cosine = x @ x.T
            labels = np.array(rows[4][a:b], np.int64)
            cosine[labels[:, None] == labels] = -2
            best = np.argsort(-cosine, axis=1)[:, :NEW_EACH]
            values = np.take_along_axis(cosine, best, axis=1)
            i, j = np.nonzero(values > worst[:, None])
            found.append((ids[i], ids[best[i, j]], values[i, j]))
    if found:
        yield edge_batch(*(np.concatenate(c) for c in zip(*found)))


def enlarged(members: DataFrame, least: float) -> DataFrame:
    """(id, links, label) from comparing each linked group whole, in blocks.

    ``members`` has id, copies, vector and component. links counts the vectors
    linked with id in another block or its own, copies included; label is the
    smallest id it is connected with there. A row goes to one task for each block
    of its group, so no task holds a large group.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    placed = members.join(blocks, "component").withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "copies", "vector"
    )
    return dealt.groupBy("component", "low", "high").applyInPandas(lambda rows: block_links(rows, least), "id long, links long, label long")


def block_links(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    ids, block, copies = rows["id"].to_numpy(), rows["block"].to_numpy(), rows["copies"].to_numpy()
    x = unit(rows["vector"].tolist(), np.float64)
    linked = x @ x.T >= least
    np.fill_diagonal(linked, False)
    counted = linked if rows["low"].iloc[0] == rows["high"].iloc[0] else linked & (block[:, None] != block)
    label = ids.copy()
    while True:
        lower = np.minimum(label, np.where(linked, label, np.iinfo(np.int64).max).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    return pd.DataFrame({"id": ids, "links": counted @ copies, "label": label})


def audited_recall(vectors: DataFrame, found: DataFrame, least: float, every: int = 20) -> float:
    """The share of true links of the vectors whose vec_id is divisible by ``every`` that ``found`` counts.

    The queries are compared with all vectors, in blocks of a thousand queries.
    """
    points = vectors.select("vec_id", "embedding").mapInArrow(packed, "vec_id long, vector binary").where("vector is not null")
    queries = points.where(F.col("vec_id") % every == 0).withColumn("block", F.floor(F.col("vec_id") / (every * 1000)))
    width = F.octet_length("vector")
    true = seen = 0
    for block, size in queries.select("block", width).distinct().collect():
        part = queries.where((F.col("block") == block) & (width == size)).toPandas()
        ids, x = part["vec_id"].to_numpy(), unit(part["vector"].tolist(), np.float64)

        def count(batches: Iterator[pa.RecordBatch], ids=ids, x=x) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    other = np.array(batch.column(0).to_pylist())
                    links = ((x @ unit(batch.column(1).to_pylist(), np.float64).T >= least) & (ids[:, None] != other)).sum(axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], ["vec_id", "links"])

        links = points.where(width == size).mapInArrow(count, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))
        row = links.join(found, "vec_id").agg(F.sum("links"), F.sum(F.least("links", "n_links"))).first()
        true, seen = true + row[0], seen + row[1]
    return seen / true if true else 1.0
