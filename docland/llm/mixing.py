"""Mix sources to target weights by entropy balancing.

Each source is to supply a given number of words.  A document's rate, the
number of times that it is taken on average, starts at one and is tilted: the
odds of the rate against its upper limit are multiplied by ``exp(tilt * x)``,
where ``x`` grows from 1/2 for the shortest documents to 1 for the longest.
Of all rates that give the source its words, these are the ones that depart
least from one copy each, measured by relative entropy between 0 and the
limit.  The tilt is the solution of a convex dual problem, found by Newton's
method; every step is one aggregation over the documents' sizes.

Rates become whole copies: most documents are rounded at random by a hash of
their id, and the few that hold a notable part of their source are rounded in
order of size so that each makes up for the error before it.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docland.llm.stored import stored
from docland.runtime import read_table

#: A document with more than this part of its source's words is rounded in order of size.
NOTABLE_PART = 1 / 2000

#: Newton's steps end when every source is this close to its target, in parts of it.
TOLERANCE = 1e-6

_MOST_STEPS = 60


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], limit: float) -> DataFrame:
    """Words that each source is to supply: ``source, source_size, docs, target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order, null
    last, take the weights in turn and share the words of all.  A source
    supplies at most ``limit`` times its size; what it can't is shared again
    among the others.  There is one row for each source, so ordering them all
    in one window is cheap.
    """
    named = F.struct(F.col("source").isNull(), F.col("source"))
    order, level = Window.orderBy(named), Window.orderBy("level", "place")
    places = F.row_number().over(order)
    shares = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
              .withColumn("place", places)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                 ((F.col("place") - 1) % len(weights) + 1).cast("int")))
              .withColumn("most", F.col("source_size") * float(limit))
              .withColumn("level", F.col("most") / F.col("weight")))
    everything = Window.partitionBy()
    # In order of level, full sources come first.  The words left for each weight are
    # those that the sources before the first one with room don't use.
    before = F.coalesce(F.sum("most").over(level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (shares.withColumn("each", (F.sum("source_size").over(everything) - before) / left)
            .withColumn("each", F.min(F.when(F.col("each") <= F.col("level"), F.struct("level", "place", "each")))
                        .over(everything)["each"])
            .select("source", "source_size", "docs",
                    F.least("most", F.coalesce(F.col("weight") * F.col("each"), F.col("most"))).alias("target")))


def _pull(size: Column, mean: Column) -> Column:
    return (size + mean) / (size + 2 * mean)


def _rate(tilt: Column, pull: Column, limit: float) -> Column:
    return limit / (1 + (limit - 1) * F.exp(-tilt * pull))


def tilts(sizes: DataFrame, targets: DataFrame, limit: float) -> DataFrame:
    """``targets`` with the tilt of each source; null where it supplies all that it can, or nothing."""
    groups = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "mix-sizes")
    part = F.try_divide("target", "source_size")
    state = stored(
        targets.withColumn("mean", F.col("source_size") / F.col("docs"))
        .withColumn("open", (F.col("target") > 0) & (part < limit * (1 - 1e-9)))
        .withColumn("tilt", F.when(F.col("open"), F.log((limit - 1) * part / (limit - part)) / 0.75))
        .withColumn("low", F.lit(-200.0)).withColumn("high", F.lit(200.0)), "mix-tilts")
    for _ in range(_MOST_STEPS):
        now = state.where("open").select(F.col("source").alias("of"), "tilt", "mean")
        rate, pull = _rate(F.col("tilt"), F.col("pull"), limit), F.col("pull")
        words = F.col("n") * F.col("size")
        sums = (groups.join(now, groups["source"].eqNullSafe(now["of"]))
                .withColumn("pull", _pull(F.col("size"), F.col("mean"))).withColumn("rate", rate)
                .groupBy("of").agg(F.sum(words * F.col("rate")).alias("words"),
                                   F.sum(words * pull * F.col("rate") * (1 - F.col("rate") / limit)).alias("slope"),
                                   F.lit(True).alias("summed")))
        over = F.col("words") > F.col("target")
        step = F.col("tilt") - F.try_divide(F.col("words") - F.col("target"), F.col("slope"))
        close = F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("target")
        state = stored(
            state.join(sums, F.col("summed") & state["source"].eqNullSafe(sums["of"]), "left")
            .withColumn("low", F.when(~over, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("step", F.when((step > F.col("low")) & (step < F.col("high")), step)
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .withColumn("tilt", F.when(F.col("open") & ~close, F.col("step")).otherwise(F.col("tilt")))
            .withColumn("open", F.col("open") & ~close)
            .select(state.columns), "mix-tilts")
        if state.where("open").isEmpty():
            break
    # Sums of floating-point numbers vary in their last digits from run to run; the copies must not.
    return state.select("source", "source_size", "target", "mean", F.round("tilt", 6).alias("tilt"))


def mix_to_targets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   weights: tuple[float, ...] = (5, 2, 1), limit: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, rate, copies, taken``,
    one row per row of ``docs``; sizes are in words.  Null texts have size 0,
    null sources are one source, and a document without words is taken as often
    as the mix takes an average one of its source, at 0 words.  Runs over the
    same rows agree.  An empty table gives an empty result.
    """
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "mix-documents")
    by_source = tilts(sized, source_targets(sized, weights, limit), limit).withColumnRenamed("source", "of")
    share = F.coalesce(F.least(F.lit(float(limit)), F.try_divide("target", "source_size")), F.lit(0.0))
    uniform = (F.xxhash64(F.col("doc_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1))) / float(1 << 52)
    rated = (sized.join(by_source, sized["source"].eqNullSafe(by_source["of"]))
             .withColumn("rate", F.when(F.col("tilt").isNull(), share)
                         .otherwise(_rate(F.col("tilt"), _pull(F.col("size"), F.col("mean")), float(limit))))
             .withColumn("notable", F.col("size") > F.col("source_size") * NOTABLE_PART)
             .withColumn("copies", F.floor(F.col("rate") + uniform).cast("int")))
    rated = rated.select("doc_id", "source", "size", "source_size", "target", "rate", "notable",
                         F.least("copies", F.lit(limit)).alias("copies"))
    small = rated.where(~F.col("notable")).drop("notable")
    # At most 1 / NOTABLE_PART documents of a source are notable, so their list is short.
    largest = F.sort_array(F.collect_list(F.when(F.col("notable"), F.struct("size", "doc_id", "rate"))), asc=False)
    lists = (rated.groupBy("source", "source_size", "target")
             .agg(largest.alias("notable"),
                  F.sum(F.when(~F.col("notable"), F.col("size") * F.col("copies")).otherwise(0)).alias("taken"),
                  F.sum(F.when(F.col("notable"), F.col("size") * F.col("rate")).otherwise(0.0)).alias("due")))
    none = F.array().cast("array<int>")
    start = F.struct((F.col("target") - F.col("taken") - F.col("due")).alias("due"), none.alias("copies"))

    def next_one(done: Column, doc: Column) -> Column:
        due = done["due"] + doc["size"] * doc["rate"]
        copies = F.least(F.greatest(F.round(due / doc["size"]), F.lit(0)), F.lit(limit)).cast("int")
        return F.struct((due - copies * doc["size"]).alias("due"),
                        F.concat(done["copies"], F.array(copies)).alias("copies"))

    large = (lists.where(F.size("notable") > 0)
             .withColumn("rounded", F.aggregate("notable", start, next_one)["copies"])
             .select("source", "source_size", "target", F.explode(F.arrays_zip("notable", "rounded")).alias("one"))
             .select("one.notable.doc_id", "source", "one.notable.size", "source_size", "target",
                     "one.notable.rate", F.col("one.rounded").alias("copies")))
    return small.unionByName(large).withColumn("taken", F.col("size") * F.col("copies"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows that the mix takes, each as often as it does, with the columns of ``docs``."""
    copies = (mix_to_targets(docs, id_col, **options).groupBy(F.col("doc_id").alias("_mix_id"))
              .agg(F.max("copies").alias("_mix_copies")).where("_mix_copies > 0"))
    # The columns travel as one, so that none of them can clash with those needed here.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    return (rows.join(copies, rows["id"].eqNullSafe(copies["_mix_id"]))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("_mix_copies")))).select("row.*"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that sources weigh 5, 2 and 1 in turn, none taken over three times."""
    return mix_to_targets(read_table(spark, tables_dir, "documents"))
