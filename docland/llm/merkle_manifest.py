"""Manifest of a dataset as a Merkle tree, to prove later that a document is unchanged.

The documents of each part (a language, say) are the leaves of a binary tree, in order
of their ids; the roots of all parts are the leaves of one more tree, whose root stands
for the whole dataset.  Two nodes that follow each other are hashed into one, and a last
node without a partner is hashed alone.

Leaves get their places without a sort.  The ids of a part are bits in bitmaps, of which
only the pages that hold any are kept, and a directory says how many bits are set before
each page.  A document's place is the number of bits before its own.  The place names a block
and a slot in it, and a block's slots are reduced by several levels at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docland.llm.stored import stored

#: Levels of the tree that one task reduces at once; a block has two to the power of this slots.
LEVELS = 12

#: Bits of an id that choose its place in a bitmap and in a page of the bitmap.
_BITMAP_BITS, _PAGE_BITS = 15, 9

#: Bits of a page's number for each level of the directory: no sum runs over more than 2**19 rows.
_DIRECTORY_BITS = 18


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value with its length in bytes, ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _sum_before(counts: DataFrame, levels: int = 2) -> DataFrame:
    """``part, unit, n`` with ``before``: the sum of ``n`` over the smaller units of the part."""
    counts = counts.withColumn("above", F.shiftright("unit", _DIRECTORY_BITS) if levels else F.lit(0).cast("long"))
    before = F.sum("n").over(Window.partitionBy("part", "above").orderBy("unit").rowsBetween(Window.unboundedPreceding, -1))
    found = counts.withColumn("before", F.coalesce(before, F.lit(0)))
    if not levels:
        return found
    above = _sum_before(counts.groupBy("part", F.col("above").alias("unit")).agg(F.sum("n").alias("n")), levels - 1)
    above = above.select("part", F.col("unit").alias("above"), F.col("before").alias("start"))
    return found.join(above, ["part", "above"]).withColumn("before", F.col("before") + F.col("start"))


def bitmap_pages(ids: DataFrame) -> DataFrame:
    """``part, page, bits, before`` of the ids in ``part, doc_id``: non-empty pages and the ids before each."""
    size = 1 << (_PAGE_BITS - 3)
    pages = 1 << (_BITMAP_BITS - _PAGE_BITS)
    bitmaps = (ids.groupBy("part", F.shiftright("doc_id", _BITMAP_BITS).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.col("doc_id").bitwiseAND((1 << _BITMAP_BITS) - 1)).alias("bits")))
    cut = F.transform(F.sequence(F.lit(0), F.lit(pages - 1)), lambda k: F.struct(
        (F.col("bucket") * pages + k).alias("unit"), F.substring("bits", k * size + 1, F.lit(size)).alias("bits")))
    found = (bitmaps.select("part", F.explode(cut).alias("page")).select("part", "page.unit", "page.bits")
             .withColumn("n", F.bitmap_count("bits").cast("long")).where("n > 0"))
    return _sum_before(found).select("part", F.col("unit").alias("page"), "bits", "before")


def _rank(doc_id: Column, bits: Column, before: Column) -> Column:
    """Ids before this one: those before its page, in the whole bytes before its bit, and in its own byte."""
    place = doc_id.bitwiseAND((1 << _PAGE_BITS) - 1).cast("int")
    byte = F.floor(place / 8).cast("int")
    own = F.conv(F.hex(F.substring(bits, byte + 1, F.lit(1))), 16, 10).cast("int")
    below = F.pow(F.lit(2), place % 8).cast("int") - 1
    return before + F.bitmap_count(F.substring(bits, F.lit(1), byte)) + F.bit_count(own.bitwiseAND(below))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(table: pa.Table, most: int) -> list[list[str]]:
    """The slots of a block, and the levels that they reduce to, at most so many."""
    slots: list[str] = [""] * len(table)
    for rank, node in zip(table["rank"].to_pylist(), table["node"].to_pylist()):
        slots[rank % (1 << most)] = node
    levels = [slots]
    for _ in range(min(most, (table["n"][0].as_py() - 1).bit_length())):
        last = levels[-1]
        levels.append([_digest("".join(last[k:k + 2])) for k in range(0, len(last), 2)])
    return levels


def _path(levels: list[list[str]], slot: int) -> list[str]:
    """What a slot is hashed with on each level: ``<`` and a left partner, ``>`` and a right one, or nothing."""
    path = []
    for level in levels[:-1]:
        partner = slot ^ 1
        path.append(("<" if partner < slot else ">") + level[partner] if partner < len(level) else "")
        slot >>= 1
    return path


def _folded(node: str, path: list[str]) -> str:
    for step in path:
        node = _digest(step[1:] + node if step[:1] == "<" else node + step[1:])
    return node


def _fold(node: Column, path: Column) -> Column:
    """The root that a leaf and its path give."""
    def up(node: Column, step: Column) -> Column:
        partner = F.substring(step, 2, 64)
        return F.sha2(F.when(F.startswith(step, F.lit("<")), F.concat(partner, node)).otherwise(F.concat(node, partner)), 256)

    return F.aggregate(path, node, up)


def _block(levels: int) -> Column:
    return F.shiftright("rank", levels).alias("block")


def _reduced(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes ``part, rank, n, node`` and what they reduce to, some levels at a time, up to one for each part."""
    def reduce(key: tuple, table: pa.Table) -> pa.Table:
        n = -(-table["n"][0].as_py() >> levels)
        return pa.table({"part": [key[0].as_py()], "rank": [key[1].as_py()], "n": [n], "node": [_levels(table, levels)[-1][0]]})

    found, most = [nodes], nodes.agg(F.max("n")).first()[0] or 1
    while most > 1:
        nodes = stored(nodes.groupBy("part", _block(levels))
                       .applyInArrow(reduce, "part string, rank long, n long, node string"), "manifest-nodes")
        found.append(nodes)
        most = -(-most >> levels)
    return found


def _paths(tables: list[DataFrame], top: DataFrame, levels: int) -> DataFrame:
    """``part, rank, path``: the way from each node of the lowest level to the top, whose own paths are given."""
    def paths(key: tuple, table: pa.Table, above: pa.Table) -> pa.Table:
        nodes, rest = _levels(table, levels), above["path"][0].as_py()
        found = [_path(nodes, rank % (1 << levels)) + rest for rank in table["rank"].to_pylist()]
        return pa.table({"part": table["part"], "rank": table["rank"], "path": pa.array(found, pa.list_(pa.string()))})

    for nodes in reversed(tables):
        top = (nodes.groupBy("part", _block(levels)).cogroup(top.groupBy("part", F.col("rank").alias("block")))
               .applyInArrow(paths, "part string, rank long, path array<string>"))
    return top


@dataclass
class Manifest:
    """``leaves``: ``part, doc_id, leaf, rank, n`` (leaves of the part).

    ``blocks``: ``part, block, path, subroot, root``: the way from each block of leaves to the root.
    A block has two to the power of ``levels`` leaves.
    """

    leaves: DataFrame
    blocks: DataFrame
    levels: int


def _leaves(docs: DataFrame, id_col: str, part_col: str, columns: Sequence[str]) -> DataFrame:
    # Parts keep their order by bytes, and null comes first.
    part = F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit(""))
    return docs.select(part.alias("part"), F.col(id_col).cast("long").alias("doc_id"),
                       leaf_digest([F.col(c) for c in columns]).alias("leaf"))


def build_manifest(docs: DataFrame, id_col: str = "doc_id", part_col: str = "lang",
                   columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), levels: int = LEVELS) -> Manifest:
    """The Merkle tree of all documents, built ``levels`` at a time.

    A leaf is the digest of ``columns``; nulls count and differ from empty texts.  Rows without
    an id aren't listed.  An id names one document of a part: repeated rows are one leaf,
    and of different rows with the same id the one with the smallest digest is listed.
    There is one part for each value of ``part_col``, null included.  An empty table gives
    an empty manifest.
    """
    leaves = stored(_leaves(docs, id_col, part_col, columns).where("doc_id is not null")
                    .groupBy("part", "doc_id").agg(F.min("leaf").alias("leaf")), "manifest-leaves")
    sizes = leaves.groupBy("part").agg(F.count("*").alias("n"))
    placed = stored(leaves.withColumn("page", F.shiftright("doc_id", _PAGE_BITS)).join(bitmap_pages(leaves), ["part", "page"])
                    .join(sizes, "part")
                    .select("part", "doc_id", "leaf", _rank(F.col("doc_id"), F.col("bits"), F.col("before")).alias("rank"), "n"),
                    "manifest-places")
    tables = _reduced(placed.select("part", "rank", "n", F.col("leaf").alias("node")), levels)
    # One row for each part: few enough for one window.
    parts = stored(tables[-1].select(
        F.lit("").alias("part"), (F.row_number().over(Window.orderBy("part")) - 1).cast("long").alias("rank"),
        F.count("*").over(Window.partitionBy()).alias("n"), "node", F.col("part").alias("name")), "manifest-parts")
    over_parts = _reduced(parts.drop("name"), levels)
    root = over_parts[-1].select("part", "rank", F.array().cast("array<string>").alias("path"))
    part_paths = stored(_paths(over_parts[:-1], root, levels).join(over_parts[-1].select("part", F.col("node").alias("root")), "part")
                        .join(parts.select("rank", "name", F.col("node").alias("subroot")), "rank")
                        .select(F.col("name").alias("part"), F.lit(0).cast("long").alias("rank"), "path", "subroot", "root"), "manifest-parts")
    blocks = _paths(tables[1:-1], part_paths.select("part", "rank", "path"), levels)
    return Manifest(placed, stored(blocks.join(part_paths.select("part", "subroot", "root"), "part")
                                   .select("part", F.col("rank").alias("block"), "path", "subroot", "root"), "manifest-blocks"), levels)


def verify(manifest: Manifest, docs: DataFrame, id_col: str = "doc_id", part_col: str = "lang",
           columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """Whether each document is the one that the manifest lists.

    Returns ``doc_id, leaf, subroot, root, proof_sha256`` as listed (the proof is the digest of all
    partners on the way to the root), ``folded_root``, the root that the given row leads to with
    those partners, and ``verified``, whether it is the true one.  There is one row for each row of
    ``docs``, with nulls where nothing is listed under its part and id, and one for each
    listed document that is missing, with a null ``folded_root``.
    """
    given = stored(_leaves(docs, id_col, part_col, columns).withColumnRenamed("leaf", "found"), "manifest-given")
    keys, levels = ["part", "doc_id"], manifest.levels
    # The whole way to the root is only handed out for the ids of rows that differ.
    changed = given.join(manifest.leaves, keys).where("found != leaf").select(*keys, F.lit(True).alias("changed")).distinct()
    leaves = manifest.leaves.join(changed, keys, "left").withColumnRenamed("leaf", "node")

    def proved(table: pa.Table, block: pa.Table) -> pa.Table:
        tree, nodes = _levels(table, levels), table["node"].to_pylist()
        rest, subroot, root = (block[c][0].as_py() for c in ("path", "subroot", "root"))
        paths = [_path(tree, rank % (1 << levels)) + rest for rank in table["rank"].to_pylist()]
        return pa.table({
            "part": table["part"], "doc_id": table["doc_id"], "leaf": table["node"],
            "subroot": [subroot] * len(nodes), "root": [root] * len(nodes),
            "proof_sha256": [_digest("".join(step[1:] for step in path)) for path in paths],
            "unchanged_root": [_folded(*pair) for pair in zip(nodes, paths)],
            "path": pa.array([path if asked else None for path, asked in zip(paths, table["changed"].to_pylist())], pa.list_(pa.string()))})

    proofs = (leaves.groupBy("part", _block(levels)).cogroup(manifest.blocks.groupBy("part", "block"))
              .applyInArrow(proved, "part string, doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                                    "unchanged_root string, path array<string>"))
    folded = F.when(F.col("found") == F.col("leaf"), F.col("unchanged_root")).otherwise(_fold(F.col("found"), F.col("path")))
    return (given.join(proofs, keys, "full").withColumn("folded_root", folded)
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")))
