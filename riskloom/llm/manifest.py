"""Prove that single rows belong to a data set, by a tree of digests.

Rows are leaves.  Up to ``arity`` neighbours become one node, until each group
of rows has one root, and the groups' roots likewise have one in common.  The
tree is a store of records, each a digest with the digests of its children.
Records lie in pages: a page holds the nodes of a fixed number of levels below
one node, so its size is bounded whatever the data hold.

A row's proof is found from the root downwards.  The digits of its rank choose
a child at each node, and the children not chosen are collected.  Read in
reverse, they lead from the row to the root.  Upper pages are walked once for
each page below them, the lowest ones once for each row.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from riskloom.operators.ordering import number_rows, running_sums
from riskloom.session import materialize

#: Most nodes on the lowest level of a page.
_PAGE_NODES = 4096
#: Number of the tree above the groups' roots; groups are numbered from 0.
_TOP = -1
_STEP = pa.struct({"before": pa.string(), "after": pa.string()})
_FOUND = pa.schema({"found": pa.string(), "path": pa.list_(_STEP)})
_RECORD = pa.struct({"digest": pa.string(), "children": pa.list_(pa.string())})
_PAGE = pa.schema({
    "tree": pa.int64(), "page": pa.int64(), "nodes": pa.int64(), "digest": pa.string(), "levels": pa.int32(), "records": pa.list_(_RECORD),
})


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: each as its byte count, a colon and the value, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(path: Column) -> Column:
    """Digest of all digests of a proof, from the row to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a row's digest and its proof lead to; the manifest's root if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


@dataclass
class Manifest:
    """A data set's root digest, its numbered rows, and the pages of its trees, lowest first."""

    root: str | None
    rows: DataFrame  # tree, rank, and the columns given
    pages: list[DataFrame]
    top_pages: list[DataFrame]
    arity: int

    def proofs(self, rows: DataFrame | None = None) -> DataFrame:
        """Add ``subroot, root, found, path`` to ``rows``: some of the manifest's own, by default all.

        ``path`` lists the digests before and after the row's own on every
        level, from the row to the root; ``found`` is the digest that the
        descent ends at.
        """
        rows = self.rows if rows is None else rows
        root = rows.sparkSession.createDataFrame([(_TOP, 0, self.root, [])], "tree long, page long, start string, above array<struct<before: string, after: string>>")
        groups = rows.select(F.lit(_TOP).cast("long").alias("tree"), F.col("tree").alias("rank")).distinct()
        subroots = materialize(_descend(self.top_pages, groups, root, self.arity), "subroots")
        starts = subroots.select(F.col("rank").alias("tree"), F.lit(0).cast("long").alias("page"), F.col("found").alias("start"), F.col("path").alias("above"))
        requests = rows.join(starts.select("tree", F.col("start").alias("subroot")), "tree").withColumn("root", F.lit(self.root))
        return _descend(self.pages, requests, starts, self.arity).drop("tree", "rank", "page")


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", arity: int = 2) -> Manifest:
    """Build the trees over ``rows``, which hold a digest column ``leaf``.

    Rows with equal ``group`` form a tree in ascending ``order``; ties follow
    the digest, and nulls come first in both columns.  Groups are ordered by
    value, text by its UTF-8 bytes.  All other columns are kept.  A repeated
    row is a leaf of its own.  Without rows the root is null.
    """
    ranked = running_sums(rows, [(order, True), (leaf, True)], {"rank": F.lit(1).cast("long")}, group_cols=[group])
    sizes = materialize(rows.groupBy(F.col(group).alias("__group")).agg(F.count(F.lit(1)).alias("nodes")), "group-sizes")
    trees = materialize(number_rows(sizes, [("__group", True)], "__tree").withColumn("tree", F.col("__tree") - 1), "groups")
    numbered = ranked.join(trees, F.col(group).eqNullSafe(F.col("__group"))).withColumn("rank", F.col("rank") - 1)
    leaves = materialize(numbered.drop("__group", "__tree"), "leaves")
    pages = _build(leaves.select("tree", "rank", F.col(leaf).alias("digest"), "nodes"), arity)
    subroots = pages[-1].select(F.lit(_TOP).cast("long").alias("tree"), F.col("tree").alias("rank"), "digest", F.lit(trees.count()).alias("nodes"))
    top_pages = _build(subroots, arity)
    root = top_pages[-1].first()
    return Manifest(root["digest"] if root else None, leaves.drop("nodes"), pages, top_pages, arity)


def _page_levels(arity: int) -> int:
    levels = 1
    while arity ** (levels + 1) <= _PAGE_NODES:
        levels += 1
    return levels


def _build(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """Pages over numbered nodes (``tree, rank, digest, nodes``), lowest first, until every tree has one node."""
    most = _page_levels(arity)
    size = arity**most

    def page(key: tuple, rows: pa.Table) -> pa.Table:
        tree, number = (k.as_py() for k in key)
        total = rows["nodes"][0].as_py()
        level = rows.sort_by("rank")["digest"].to_pylist()
        records, levels = [], 0
        while levels < most and (total > size or len(level) > 1):
            groups = [level[i : i + arity] for i in range(0, len(level), arity)]
            level = [hashlib.sha256("".join(g).encode()).hexdigest() for g in groups]
            records += [{"digest": d, "children": g} for d, g in zip(level, groups)]
            levels += 1
        made = {"tree": tree, "page": number, "nodes": -(-total // size), "digest": level[0], "levels": levels, "records": records}
        return pa.Table.from_pylist([made], schema=_PAGE)

    pages = []
    while True:
        numbered = nodes.withColumn("page", F.floor(F.col("rank") / size))
        pages.append(materialize(numbered.groupBy("tree", "page").applyInArrow(page, from_arrow_schema(_PAGE)), "pages"))
        if not pages[-1].where("nodes > 1").head(1):
            return pages
        nodes = pages[-1].select("tree", F.col("page").alias("rank"), "digest", "nodes")


def _descend(pages: list[DataFrame], requests: DataFrame, starts: DataFrame, arity: int) -> DataFrame:
    """Add ``page, found, path`` to requests (``tree, rank`` and other columns), from ``starts`` down."""
    size = arity ** _page_levels(arity)

    def paged(rows: DataFrame) -> DataFrame:
        return rows.withColumn("page", F.floor(F.col("rank") / size))

    wanted = [paged(requests)]
    for _ in pages[1:]:
        wanted.append(paged(wanted[-1].select("tree", F.col("page").alias("rank")).distinct()))
    reached = starts
    for stored, rows in zip(reversed(pages), reversed(wanted)):
        schema = T.StructType([*rows.schema, *from_arrow_schema(_FOUND)])
        walked = stored.join(reached, ["tree", "page"]).groupBy("tree", "page").cogroup(rows.groupBy("tree", "page")).applyInArrow(_walk(arity, schema), schema)
        reached = walked.select("tree", F.col("rank").alias("page"), F.col("found").alias("start"), F.col("path").alias("above"))
    return walked


def _walk(arity: int, schema: T.StructType):
    """Find the requested nodes of one page, looking up every node's children by its digest."""

    def walk(stored: pa.Table, requests: pa.Table) -> pa.Table:
        if not stored.num_rows:
            return to_arrow_schema(schema).empty_table()
        page = stored.to_pylist()[0]
        children = {r["digest"]: r["children"] for r in page["records"]}
        found, paths = [], []
        for rank in requests["rank"].to_pylist():
            node, steps = page["start"], []
            for level in reversed(range(page["levels"])):
                digit = rank // arity**level % arity
                among = children[node]
                steps.append({"before": "".join(among[:digit]), "after": "".join(among[digit + 1 :])})
                node = among[digit]
            found.append(node)
            paths.append(steps[::-1] + page["above"])
        columns = [*requests.columns, found, paths]
        return pa.table([pa.array(c, f.type) if isinstance(c, list) else c for c, f in zip(columns, to_arrow_schema(schema))], to_arrow_schema(schema))

    return walk
