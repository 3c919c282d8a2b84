"""Near-duplicate documents: a similarity join on sets of word shingles.

Two texts link when their sets of shingles (runs of five words) have a Jaccard
similarity of at least 0.8.  Shingles are ranked from rare to frequent.  Linked
sets share a shingle within the first few ranks of each, and two of them if one
more rank is added.  A document is therefore indexed under each rare shingle of
this extended prefix, and under pairs of its frequent ones; documents that meet
under a key are compared in full.

What keeps large groups of near copies cheap: documents with equal sets are
compared once, and a document is first compared with one other under its keys.
Components that are still apart after that are compared by a document in the middle of
each, and by pairs of documents only where these two aren't far enough apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.llm.block_lookup import answers_to, even_firsts, in_blocks, with_answers
from docland.llm.components import components
from docland.llm.stored import stored
from docland.llm.words import runs, sliced_words
from docland.runtime import read_table

#: Bytes of text whose shingles one task holds.  Most shingles occur in one block only, whatever its size.
BLOCK_BYTES = 4 << 20

#: A shingle is frequent if documents of more components than this have it in their prefix.
FREQUENT = 64

#: Documents meet one other at a time as long as more than this part of them find a link.
WORTHWHILE = 0.02


def _shingle_sets(texts: pa.ChunkedArray, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text; a text with fewer words is one shingle."""
    for words in sliced_words(texts):
        hashes, bounds = words.hashes, words.bounds.tolist()
        whole = runs(hashes, n)
        for first, end in zip(bounds, bounds[1:]):
            count = end - first
            yield np.unique(whole[first:end - n + 1] if count >= n else runs(hashes[first:end], max(count, 1)))


def _least_shared(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many shingles a set of this size shares with any set that it links to."""
    return -(-percent * size // 100)


def shingle_prefixes(docs: DataFrame, n: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n_shingles, set_key, alone, prefix, shingles`` for every document.

    ``alone`` counts the shingles that no other document has, ``prefix`` has those to
    index, which follow them in rank, and ``shingles`` the whole set.  The last two are null where so many shingles occur in no other document that
    nothing can link.  ``set_key`` is a 128-bit hash of the set.
    """
    blocks, count = in_blocks(docs, id_col, text_col, BLOCK_BYTES)

    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate(list(_shingle_sets(table["text"], n))), return_counts=True)

    def answer(keys: np.ndarray, total: np.ndarray) -> np.ndarray:
        return total

    def finish(table: pa.Table, total: np.ndarray, _: int) -> pa.Table:
        sets = list(_shingle_sets(table["text"], n))
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        ends = np.cumsum(sizes)
        _, at = np.unique(np.concatenate(sets), return_inverse=True)
        often = total[at]
        alone = np.diff(np.concatenate([[0], np.cumsum(often == 1)])[np.concatenate([[0], ends])])
        prefixes, shingles = [None] * len(sets), [None] * len(sets)
        lengths = sizes - _least_shared(sizes, percent) + 1
        for k in np.flatnonzero((sizes > 0) & (alone < lengths)).tolist():
            ranked = sets[k][np.lexsort((sets[k], often[ends[k] - sizes[k]:ends[k]]))]
            prefixes[k] = ranked[alone[k]:lengths[k] + 1].view(np.int64)
            shingles[k] = sets[k].tobytes()
        return pa.table({
            "doc_id": table["doc_id"], "n_shingles": pa.array(sizes), "alone": pa.array(alone),
            "set_key": pa.array((xxhash.xxh3_128_digest(one.tobytes()) for one in sets), pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())), "shingles": pa.array(shingles, pa.binary())})

    kind = blocks.schema["doc_id"].dataType.simpleString()
    return with_answers(blocks, answers_to(blocks, ask, answer, even_firsts(count)), finish,
                        f"doc_id {kind}, n_shingles long, alone long, set_key binary, prefix array<long>, shingles binary")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs ``a, b`` with ``near``, the similarity of their sets, and whether they are ``linked``."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, linked = [], []
            for left, right in zip(batch.column("of_a"), batch.column("of_b")):
                left, right = (np.frombuffer(x.as_py(), np.uint64) for x in (left, right))
                every = len(np.union1d(left, right))
                shared = len(left) + len(right) - every
                near.append(shared / every)
                linked.append(100 * shared >= percent * every)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(near, pa.float64()), pa.array(linked, pa.bool_())],
                                             ["a", "b", "near", "linked"])

    kind = sets.schema["doc_id"].dataType.simpleString()
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(compare, f"a {kind}, b {kind}, near double, linked boolean"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct pairs ``a, b`` whose sets are similar enough."""
    return _compared(pairs, sets, percent).where("linked").select("a", "b")


def _joined_parts(parts: DataFrame, links: DataFrame) -> DataFrame:
    """The component ``part`` of every ``doc``, after the links ``a, b`` between documents."""
    ends = (links.join(parts.withColumnsRenamed({"doc": "a", "part": "part_a"}), "a")
            .join(parts.withColumnsRenamed({"doc": "b", "part": "part_b"}), "b")
            .select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))
    moved = components(ends).withColumnsRenamed({"node": "part"})
    return stored(parts.join(moved, "part", "left").select("doc", F.coalesce("component", "part").alias("part")), "parts")


def _can_link(one: str, two: str, percent: int) -> Column:
    """Whether sets can be similar enough whose last shared shingle so far has these ranks in them.

    At most the shingles of higher rank are shared besides the ``met`` ones up to there.
    """
    rest = F.least(F.col(f"{one}.n") - F.col(f"{one}.place"), F.col(f"{two}.n") - F.col(f"{two}.place"))
    most = F.col(f"{one}.met") - 1 + rest
    return (100 + percent) * most >= percent * (F.col(f"{one}.n") + F.col(f"{two}.n"))


def _hub_meetings(index: DataFrame, percent: int) -> DataFrame:
    """For each document one of another component that is the most like others under most of its keys.

    That is the one with the smallest part of shingles of its own; in a group of near
    copies it is the text that the others vary, and they share many keys with it.
    """
    entry = F.struct("own", "doc", "part", "n", "place", "met")
    hubs = index.groupBy("key").agg(F.min(entry).alias("hub"))
    return (index.alias("l").join(hubs, "key").where("hub.part != l.part").where(_can_link("l", "hub", percent))
            .groupBy("l.doc").agg(F.mode("hub.doc", True).alias("hub"))
            .select(F.greatest("doc", "hub").alias("a"), F.least("doc", "hub").alias("b")).distinct())


def _entries(index: DataFrame, percent: int) -> DataFrame:
    """Keys under which documents of different components may meet: rare shingles, and pairs of frequent ones."""
    # A document's frequent keys are part of its own prefix, so the list is no longer than that.
    lists = (index.where(F.col("parts") > FREQUENT).groupBy("doc", "n", "part")
             .agg(F.sort_array(F.collect_list(F.struct("place", "key"))).alias("keys")))
    pairs = (lists.select("doc", "n", "part", "keys", F.posexplode("keys").alias("at", "one"))
             .select("doc", "n", "part", "one", F.explode(F.expr("slice(keys, at + 2, size(keys))")).alias("two"))
             .select(F.struct("one.key", F.col("two.key").alias("second")).alias("key"), "doc", "n", "part",
                     "two.place", F.lit(2).alias("met")))
    # Sets that may link by one shared shingle are indexed under single frequent ones as well.  Before their
    # first rare shared shingle two sets may share a frequent one, which counts as met; with two they meet as a pair.
    single = index.where((F.col("parts") <= FREQUENT) | (percent * F.col("n") <= 100)).select(
        F.struct("key", F.lit(None).cast("long").alias("second")).alias("key"), "doc", "n", "part", "place",
        F.lit(2).alias("met"))
    return single.unionByName(pairs).withColumn("key", F.xxhash64("key"))


def _remaining_links(index: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join all components of which any two documents are similar enough.

    Components that share a key are compared by one document of each.  1 - similarity is a
    distance: two documents can only link if the way from one to the other over those two isn't
    too long.  So large groups of near copies that share no more than a passage are told apart at
    once, and documents meet in pairs only where groups reach far enough towards each other.
    """
    parts = index.select("key", "part").distinct().groupBy("key").agg(F.count("*").alias("parts")).where("parts > 1")
    index = stored(index.join(parts, "key"), "open-index")
    middles = (index.groupBy("part").agg(F.min(F.struct("own", "doc")).alias("first"), (F.min("doc") != F.max("doc")).alias("many"))
               .select("part", F.col("first.doc").alias("middle"), "many"))
    middles = stored(middles, "middles")
    entries = _entries(index, percent)
    # The smallest set and the longest rest of a component stand for all its documents under a key.
    groups = entries.groupBy("key", "part").agg(F.min("n").alias("n"), F.max(F.col("n") - F.col("place")).alias("rest"), F.max("met").alias("met"))
    groups = groups.withColumn("place", F.col("n") - F.col("rest"))
    left, right = groups.alias("l"), groups.alias("r")
    meeting = stored(left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.part") < F.col("r.part")) & _can_link("l", "r", percent))
                     .select(F.col("l.key").alias("key"), F.col("l.part").alias("part_a"), F.col("r.part").alias("part_b")), "meetings")

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*(F.col(c).alias(f"{c}_{name}") for c in table.columns))

    middle_pairs = stored(meeting.select("part_a", "part_b").distinct().join(side(middles, "a"), "part_a").join(side(middles, "b"), "part_b")
                     .withColumnsRenamed({"middle_a": "a", "middle_b": "b"}), "meeting-parts")
    compared = stored(_compared(middle_pairs.select("a", "b"), sets, percent), "compared-parts")
    linked = compared.where("linked").select("a", "b")
    # How much further apart than linked documents the middles are; a little less, since the distances are rounded.
    apart = (middle_pairs.where("many_a or many_b").join(compared.where("not linked"), ["a", "b"])
             .select("part_a", "part_b", (percent / 100 - F.col("near") - 1e-9).alias("gap")))
    wide = middles.where("many").join(apart.select(F.explode(F.array("part_a", "part_b")).alias("part")).distinct(), "part")
    ways = (index.select("part", "doc").distinct().join(wide, "part").where("doc != middle")
            .select(F.col("doc").alias("a"), F.col("middle").alias("b"), "part"))
    longest = (_compared(ways.select("a", "b"), sets, percent).join(ways.select("a", "part"), "a")
               .groupBy("part").agg(F.max(1 - F.col("near")).alias("longest")))
    # A component of one document reaches nowhere.
    longest = stored(middles.select("part").join(longest, "part", "left").select("part", F.coalesce("longest", F.lit(0.0)).alias("longest")), "reaches")
    near = stored(apart.join(side(longest, "a"), "part_a").join(side(longest, "b"), "part_b")
                  .where("gap <= longest_a + longest_b").select("part_a", "part_b"), "near-parts")
    places = (meeting.join(near, ["part_a", "part_b"]).select("key", F.explode(F.array("part_a", "part_b")).alias("part")).distinct())
    meeting_entries = entries.join(places, ["key", "part"], "left_semi")
    left, right = meeting_entries.alias("l"), meeting_entries.alias("r")
    pairs = (left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.part") < F.col("r.part")) & _can_link("l", "r", percent))
             .select(F.greatest("l.doc", "r.doc").alias("a"), F.least("l.doc", "r.doc").alias("b")).distinct())
    return linked.unionByName(_verified(pairs, sets, percent))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents are in one component if a chain of links joins them; the component is
    its smallest id.  Null texts and texts without words have no shingles and link
    with nothing, not even each other.  Rows with a null id are left out; rows
    repeated with their id get the same answer.
    """
    documents = stored(shingle_prefixes(docs.where(F.col(id_col).isNotNull()), n, percent, id_col, text_col), "shingles")
    sharing = documents.where("prefix is not null")
    classes = stored(sharing.groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "shingle-classes")
    firsts = classes.select(F.col("first_id").alias("doc_id"))
    sets = stored(sharing.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "shingle-sets")
    index = stored(sets.select(F.posexplode("prefix").alias("place", "key"), F.col("doc_id").alias("doc"), "alone",
                               F.col("n_shingles").alias("n"))
                   .select("key", "doc", "n", (F.col("alone") / F.col("n")).alias("own"),
                           (F.col("alone") + F.col("place")).alias("place"), F.lit(1).alias("met")), "shingle-index")
    parts = stored(sets.select(F.col("doc_id").alias("doc"), F.col("doc_id").alias("part")), "parts")
    total, joined = parts.count(), None
    while joined is None or joined > total * WORTHWHILE:
        found = stored(_verified(_hub_meetings(index.join(parts, "doc"), percent), sets, percent), "near-links")
        joined = found.count()
        parts = _joined_parts(parts, found)
    parts = _joined_parts(parts, _remaining_links(index.join(parts, "doc"), sets, percent))
    groups = classes.join(parts.withColumnsRenamed({"doc": "first_id", "part": "component"}), "first_id")
    return (documents.select("doc_id", "n_shingles", F.when(F.col("prefix").isNotNull(), F.col("set_key")).alias("set_key"))
            .join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their component or without an id, with their columns."""
    kept = near_duplicates(docs, **options).where("doc_id = component_id").select(F.col("doc_id").alias("_first_id"))
    own_id = docs[options.get("id_col", "doc_id")]
    return docs.join(kept, own_id == kept["_first_id"], "left_semi").unionByName(docs.where(own_id.isNull()))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near-duplicates among all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
