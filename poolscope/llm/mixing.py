"""Mix text sources to target weights along a time-varying curriculum.

Each source has a weight schedule over the training run.  Its integral is the
source's cumulative demand for words; inverting it tells when the next word of
a source is due.  A source's documents, in hash order, are laid along that
demand, so every document gets its positions in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poolscope.llm.ranks import running_total
from poolscope.session import materialize
from poolscope.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in code-point order (null last), repeating.
WEIGHTS = (5, 2, 1)
# Slope of each weight's schedule: heavy sources fade over the run, light ones grow.
# Only differences count, which must stay below 1.
SLOPES = (-0.4, 0.2, 0.6)
SHARE = 1.5
MOST_REPEATS = 2


def _cycle(number: Column, values: tuple) -> Column:
    return F.element_at(F.array(*(F.lit(float(v)) for v in values)), ((number - 1) % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=SHARE, repeats=MOST_REPEATS) -> DataFrame:
    """Words wanted from each source: source, source_no, source_size, target.

    The targets add up to ``share`` of all words, by weight; none exceeds
    ``repeats`` times its source's size, and what it can't take goes to the
    others by weight.  The windows here run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")))
    weighed = numbered.select("source", "source_no", "source_size", _cycle(F.col("source_no"), weights).alias("weight"),
                              (F.lit(float(repeats)) * F.col("source_size")).alias("most"))
    # Sources fill up in the order of most / weight.  If those before one are full, the rest share
    # what remains; the highest such level is the one that holds for all.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    levels = weighed.withColumn("level", (share * F.sum("source_size").over(every) - full) / open_weight)
    return levels.select("source", "source_no", "source_size",
                         F.least("most", F.col("weight") * F.max("level").over(every)).alias("target"))


def centred_slopes(targets: DataFrame, slopes=SLOPES) -> DataFrame:
    """Add each source's ``slope``, less the mean by words: then the sources' demands add up to
    the same number of words at any time, and half of all words are due at position 0.5."""
    own, every = _cycle(F.col("source_no"), slopes), Window.partitionBy()
    mean = F.try_divide(F.sum(own * F.col("target")).over(every), F.sum("target").over(every))
    return targets.withColumn("slope", own - F.coalesce(mean, F.lit(0.0)))


def demand_position(share: Column, slope: Column) -> Column:
    """When, from 0 to 1, a source has delivered ``share`` of its words.

    Its weight moves linearly from 1 - slope to 1 + slope, so the demand up to
    time t is t + slope * (t * t - t); this solves for t.
    """
    b = 1 - slope
    return 2 * share / (b + F.sqrt(b * b + 4 * slope * share))


def schedule(docs: DataFrame, weights=WEIGHTS, slopes=SLOPES, share=SHARE, repeats=MOST_REPEATS) -> DataFrame:
    """One row per document with its place in the mix.

    Returns ``doc`` (the input row as a struct, so no column can clash), size
    (words), source_size, target, taken (words the mix takes, repeats counted)
    and ``positions``, one for each time the document is taken.  The last
    document of a source is taken only up to the target, so the words taken
    match it to the word.  A null or empty text has size 0 and is taken where
    its turn comes; a null source is a source; repeated rows each count; an
    empty table gives no rows.  The order is a hash of the id, so reruns agree.
    """
    rows = docs.select(F.struct("*").alias("doc")).withColumns({
        "size": F.coalesce(F.regexp_count(F.col("doc.text"), F.lit(WORD)), F.lit(0)).cast("long"), "key": F.xxhash64("doc.doc_id", "doc.text")})
    sizes = materialize(docs.select("source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = materialize(centred_slopes(source_targets(sizes, weights, share, repeats), slopes))
    known = targets.withColumnRenamed("source", "from_source")
    joined = rows.join(known, F.col("doc.source").eqNullSafe(F.col("from_source"))).drop("from_source")
    placed = running_total(joined, sizes.count(), "source_no", F.xxhash64(F.lit("mix"), "doc.doc_id"), ["key"], F.col("size"), "start")
    wanted = F.round("target").cast("long")
    copies = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda i: F.col("start") + i * F.col("source_size"))
    taken = F.filter(copies, lambda at: at < wanted)
    words = F.aggregate(taken, F.lit(0).cast("long"), lambda total, at: total + F.least(F.col("size"), wanted - at))
    return placed.select("doc", "size", "source_size", "target", words.alias("taken"),
                         F.transform(taken, lambda at: demand_position(at / wanted, F.col("slope"))).alias("positions"))


def training_order(mix: DataFrame, position: str | None = None) -> DataFrame:
    """The documents of a mix, each as often as it is taken, sorted by training position.

    The sort is by ranges: each output partition holds one stretch of the run.
    ``position`` names a column to add with the place in the run, from 0 to 1;
    it takes the place of a document column of that name.
    """
    ordered = mix.select("doc", F.explode("positions").alias("position")).orderBy("position", F.col("doc.doc_id"))
    kept = [F.col("doc")[c].alias(c) for c in mix.schema["doc"].dataType.names if c.lower() != (position or "").lower()]
    return ordered.select(*kept, *([F.col("position").alias(position)] if position else []))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to 150% of their words, sorted by when each is first due."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    mix = schedule(docs).select("doc.doc_id", "size", "source_size", "target", "taken", "positions")
    return mix.orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")
