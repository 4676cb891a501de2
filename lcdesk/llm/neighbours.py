"""Near-duplicate embeddings by NN-descent.

A graph that gives every vector its nearest known neighbours is refined in rounds: the
neighbours of each vector are compared with each other, because two vectors near the same one are
probably near each other. The first graph comes from random hyperplanes: vectors
on the same sides of many of them are neighbours in sorted order. Links are pairs with at least the wanted cosine. Rounds
go on until they hardly find any more; lists that are full of links take no part in them.

A list that is full of links may hide more of them, in the vector's own connected component and in
others. A link that no list shows has a full list at both ends. So each component gets a ball around its
vectors with full lists, and components whose balls are near enough for a link share an area. The vectors of an
area are compared tile by tile; links are counted there instead of being written out, and join components. An audit
compares a sample with all vectors; where links are too rare for that to tell, other hyperplanes search for links again, and
the share that was known already is taken. If too many links are missing, more hyperplanes are tried. Only if that does not
help are all vectors with equal labels compared.

Equal vectors are compared once, however many rows share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lcdesk.llm.common import join_small, saved
from lcdesk.llm.components import connected_components

#: Vectors on one side of a tile.
TILE = 256
#: Vectors that the audit compares with all others at first, and at most.
AUDIT, AUDIT_MOST = 1_000, 16_000
#: Linked vectors that a sample must have to tell the recall, unless it holds all vectors.
AUDIT_LINKED = 50


def units(vectors: pd.Series) -> np.ndarray:
    """Rows of length 1 in double precision."""
    x = np.array(vectors.tolist(), np.float64)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows of each group, from batches that are sorted by ``keys``."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        now = batch[keys].to_numpy()
        starts = [0, *(np.flatnonzero((now[1:] != now[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        for i, (a, b) in enumerate(zip(starts, starts[1:])):
            if held and (i or (held[-1][keys].iloc[-1].to_numpy() != now[0]).any()):
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(batch.iloc[a:b])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def seed_edges(items: DataFrame, tables: range, planes: int, floor: float, reach: int = 4) -> DataFrame:
    """Edges (``a``, ``b``, ``cosine``) between neighbours in the order of each table's hyperplane sides."""

    @F.pandas_udf("array<bigint>")
    def sides(vectors: pd.Series) -> pd.Series:
        x = units(vectors)
        codes = []
        for t in tables:
            normals = np.random.default_rng(1_000 + t).standard_normal((x.shape[1], planes))
            codes.append(((x @ normals > 0) << np.arange(planes)).sum(axis=1))
        return pd.Series(list(np.stack(codes, axis=1)))

    # Saved, because dealing rows by range reads them twice.
    coded = saved(items.select("node", "label", "vector", sides("vector").alias("codes")))
    coded = coded.select("node", "label", "vector", F.posexplode("codes").alias("table", "code"))
    order = ["table", "label", "code", "node"]
    # By range, not by hash: a code that very many vectors share is spread over several tasks.
    count = max(8, int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for batch in batches:
            rows = batch if tail is None else pd.concat([tail, batch])
            x, node, group = units(rows["vector"]), rows["node"].to_numpy(), rows[["table", "label", "code"]].to_numpy()
            for step in range(1, min(reach, len(rows) - 1) + 1):
                near = (x[step:] * x[:-step]).sum(axis=1)
                good = (near >= floor) & (group[step:] == group[:-step]).all(axis=1)
                yield pd.DataFrame({"a": node[:-step][good], "b": node[step:][good], "cosine": near[good]})
            tail = rows.iloc[-reach:]

    return coded.repartitionByRange(count, *order).sortWithinPartitions(*order).mapInPandas(compare, "a bigint, b bigint, cosine double")


def nearest(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest known neighbours ``b`` of each ``a``, from edges in either direction."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")).where("a != b").distinct()
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return both.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def full_lists(graph: DataFrame, k: int, threshold: float) -> DataFrame:
    """Vectors (``node``) whose list holds links only, so that it may hide more of them."""
    return graph.where(F.col("cosine") >= threshold).groupBy(F.col("a").alias("node")).count().where(F.col("count") >= k).select("node")


def descend(items: DataFrame, graph: DataFrame, k: int, floor: float, threshold: float) -> DataFrame:
    """One round: compare the neighbours of each vector with each other, but for those whose lists are both full of links."""
    lists = graph.select(F.col("a").alias("centre"), F.col("b").alias("node"))
    full = full_lists(graph, k, threshold).withColumn("full", F.lit(True))
    members = items.select("node", "vector").join(full, "node", "left").withColumn("full", F.coalesce("full", F.lit(False)))
    gathered = lists.join(members, "node").repartition("centre").sortWithinPartitions("centre")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["centre"]):
            full = rows["full"].to_numpy()
            if len(rows) < 2 or full.all():
                continue
            x, node = units(rows["vector"]), rows["node"].to_numpy()
            near = x @ x.T
            a, b = np.nonzero(np.triu((near >= floor) & ~(full[:, None] & full), 1))
            yield pd.DataFrame({"a": node[a], "b": node[b], "cosine": near[a, b]})

    found = gathered.mapInPandas(compare, "a bigint, b bigint, cosine double")
    return nearest(graph.unionByName(found), k)


def in_tiles(members: DataFrame, group: str) -> DataFrame:
    """Rows dealt by ``group``, ``low`` and ``high``, so that every two tiles of a group meet; ``tile`` is a row's own."""
    # Every row is copied once for each tile, so groups of more than 16 tiles get tiles of up to four times the size.
    count = F.count(F.lit(1))
    tiles = F.greatest(F.least(F.ceil(count / TILE), F.lit(16)), F.ceil(count / (4 * TILE)))
    tiles = members.groupBy(group).agg(tiles.cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    placed = join_small(members, saved(tiles), [group]).withColumn("tile", tile)
    # A tile meets every tile of its group: as the row tile and as the column tile.
    spread = placed.select(*members.columns, "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    pair = [F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")]
    keys = [group, "low", "high"]
    return spread.select(*members.columns, "tile", *pair).repartition(*keys).sortWithinPartitions(*keys)


def least_reached(linked: np.ndarray, root: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the smallest ``root`` of the rows that it leads to."""
    while len(root) and (root != root[0]).any():
        least = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        if (least == root).all():
            break
        root = least
    return root


def shared_areas(items: DataFrame, graph: DataFrame, roots: DataFrame, threshold: float, k: int) -> DataFrame:
    """``node``, ``root`` and ``area``: components that hidden links may join are in one area."""
    members = saved(full_lists(graph, k, threshold).join(roots, "node").join(items.select("node", "label", "vector"), "node"))
    centres = saved(members.groupBy("root").agg(F.min_by("vector", "node").alias("centre"), F.min("label").alias("label")))

    @F.pandas_udf("double")
    def angle(vectors: pd.Series, centres: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=float)
        return pd.Series(np.arccos(np.clip((units(vectors) * units(centres)).sum(axis=1), -1, 1)))

    radii = join_small(members.select("root", "vector"), centres, ["root"]).groupBy("root").agg(F.max(angle("vector", "centre")).alias("radius"))
    balls = saved(centres.join(radii, "root").withColumnRenamed("root", "node"))
    reach = np.arccos(threshold) + 1e-6  # more than rounding can take away

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["label", "low", "high"]):
            x, node, radius = units(rows["centre"]), rows["node"].to_numpy(), rows["radius"].to_numpy()
            near = np.arccos(np.clip(x @ x.T, -1, 1)) <= radius[:, None] + radius[None, :] + reach
            yield pd.DataFrame({"a": node, "b": least_reached(near, node)})

    areas = connected_components(in_tiles(balls, "label").mapInPandas(compare, "a bigint, b bigint"))
    areas = saved(areas.select(F.col("node").alias("root"), F.col("root").alias("area")))
    return join_small(roots, areas, ["root"], "left").select("node", "root", F.coalesce("area", "root").alias("area"))


def count_links(items: DataFrame, placed: DataFrame, threshold: float) -> DataFrame:
    """``node``, ``root`` and ``links`` of each linked vector: how many rows of other vectors of its area are linked with it.

    Links between components join them; ``root`` is the smallest node of the joined one.
    """
    members = saved(items.join(placed, "node").select("area", "root", "node", "copies", "vector"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["area", "low", "high"]):
            x, root, copies = units(rows["vector"]), rows["root"].to_numpy(), rows["copies"].to_numpy()
            linked = x @ x.T >= threshold
            np.fill_diagonal(linked, False)
            if rows["low"].iloc[0] != rows["high"].iloc[0]:  # pairs within a tile are counted in its own group
                tiles = rows["tile"].to_numpy()
                linked &= tiles[:, None] != tiles[None, :]
            yield pd.DataFrame({"node": rows["node"].to_numpy(), "root": root, "links": linked @ copies, "reached": least_reached(linked, root)})

    compared = in_tiles(members, "area").mapInPandas(compare, "node bigint, root bigint, links bigint, reached bigint")
    reached = F.collect_set(F.when(F.col("reached") != F.col("root"), F.col("reached"))).alias("reached")
    counted = saved(compared.groupBy("node", "root").agg(F.sum("links").alias("links"), reached).where("links > 0"))
    joined = connected_components(counted.select(F.col("root").alias("a"), F.explode("reached").alias("b")))
    joined = saved(joined.select(F.col("node").alias("root"), F.col("root").alias("joined")))
    return join_small(counted, joined, ["root"], "left").select("node", F.coalesce("joined", "root").alias("root"), "links")


def audit(items: DataFrame, counted: DataFrame, threshold: float, seed: int = 3) -> float | None:
    """Mean share of its true links that was found for a linked vector, over a sample compared with all vectors.

    The sample grows until it has enough linked vectors. None if even the largest one has too few to tell.
    """
    size = AUDIT
    while size <= AUDIT_MOST:
        chosen = items.orderBy(F.xxhash64(F.lit(seed), "node"), "node").limit(size).select("node", "label", "vector").toPandas()
        true = saved(true_links(items, chosen, threshold))
        share = F.least(F.lit(1.0), F.coalesce("links", F.lit(0)) / F.col("true_links"))
        linked, recall = true.join(counted, "node", "left").agg(F.count(F.lit(1)), F.avg(share)).first()
        if linked >= AUDIT_LINKED or len(chosen) < size:
            return recall if linked else 1.0
        size *= 4
    return None


def known_share(graph: DataFrame, found: DataFrame, threshold: float) -> float:
    """Share of the links of an independent search (``a``, ``b``, ``cosine``) that the graph has already; 1 if it found none."""
    links = found.where((F.col("cosine") >= threshold) & (F.col("a") != F.col("b"))).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    held = graph.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().withColumn("held", F.lit(1.0))
    return links.join(held, ["a", "b"], "left").agg(F.avg(F.coalesce("held", F.lit(0.0)))).first()[0] or float(links.isEmpty())


def true_links(items: DataFrame, chosen: pd.DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``true_links`` of the ``chosen`` vectors that are linked with any other."""
    node, label = chosen["node"].to_numpy(), chosen["label"].to_numpy()
    x = units(chosen["vector"]) if len(chosen) else np.zeros((0, 0))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links = np.zeros(len(x), np.int64)
        for rows in batches:
            if not len(rows):
                continue
            y, others, labels, copies = units(rows["vector"]), rows["node"].to_numpy(), rows["label"].to_numpy(), rows["copies"].to_numpy()
            for start in range(0, len(x), AUDIT):
                part = slice(start, start + AUDIT)
                near = (x[part] @ y.T >= threshold) & (label[part, None] == labels[None, :]) & (node[part, None] != others[None, :])
                links[part] += near @ copies
        yield pd.DataFrame({"node": node, "links": links})[links > 0]

    found = items.select("node", "label", "vector", "copies").mapInPandas(compare, "node bigint, links bigint")
    return found.groupBy("node").agg(F.sum("links").alias("true_links"))


def near_duplicates(
    vectors: DataFrame, threshold: float = 0.98, k: int = 12, floor: float = 0.8, tables: int = 12, recall: float = 0.98, attempts: int = 4
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for rows of ``vec_id``, ``embedding``, ``label``.

    Only vectors with equal labels are compared. A null label, and a vector that is null, empty, zero or
    holds a null or non-finite component, links with nothing. Vectors of another
    length than the most common one of the table do not either. ``kept`` marks the smallest id of each component. Repeated
    ids stay repeated and count as different rows. Other columns are ignored.
    """
    rows = saved(vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), F.col("embedding").cast("array<double>").alias("vector")))
    size = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    fine = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists("vector", lambda c: c != 0)
    usable = F.coalesce(F.col("label").isNotNull() & (F.size("vector") == (size[0]["n"] if size else 0)) & fine, F.lit(False))
    groups = rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    items = saved(groups)
    total = items.count()
    planes = max(8, int(np.ceil(np.log2(max(2, total)))))
    graph = None
    for attempt in range(attempts):
        seeds = nearest(seed_edges(items, range(attempt * tables, (attempt + 1) * tables), planes, floor), k)
        graph = saved(seeds if graph is None else nearest(graph.unionByName(seeds), k))
        links = graph.where(F.col("cosine") >= threshold).count()
        while links:
            graph = saved(descend(items, graph, k, floor, threshold))
            before, links = links, graph.where(F.col("cosine") >= threshold).count()
            if links - before <= 0.001 * total:
                break
        roots = saved(connected_components(graph.where(F.col("cosine") >= threshold).select("a", "b")))
        counted = saved(count_links(items, shared_areas(items, graph, roots, threshold, k), threshold))
        found = audit(items, counted, threshold)
        if found is None:
            again = range((attempts + attempt) * tables, (attempts + attempt + 1) * tables)
            found = known_share(graph, seed_edges(items, again, planes, threshold), threshold)
        if found >= recall:
            break
    if found < recall:
        everyone = items.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), F.col("label").alias("area"))
        counted = saved(count_links(items, everyone, threshold))
    named = saved(items.join(counted, "node", "left").withColumn("root", F.coalesce("root", "node")))
    linked = named.where((F.col("copies") > 1) | F.col("links").isNotNull())
    linked = saved(linked.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "root"))
    out = join_small(rows.withColumn("usable", usable), linked, ["label", "vector"], "left")
    root = F.when(F.col("usable"), F.col("root"))
    return out.select(
        "vec_id",
        F.coalesce(F.when(F.col("usable"), F.col("links")), F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce(root, "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce(root, "vec_id")).alias("kept"),
    )
