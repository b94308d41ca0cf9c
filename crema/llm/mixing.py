"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents then all expect the same
number of copies, target over size. Laid end to end, in order of size, the expected
copies of a source's documents form a line; with one random offset for the source, a
document is emitted once for each whole number within its piece of that line. So a
source's total comes out right, and the order by size spreads the rounding over short
and long documents alike.

The running sums are counts of documents times a constant. They are put together from
counts by size, by slot within a size, and by place in a slot, so no task holds a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source and size are counted in so many slots.
SLOTS = 256
#: Working columns; a document column of such a name is not expected.
_SIZE, _SOURCE, _SLOT = "__size", "__source", "__slot"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Target of every source: ``source``, ``source_size``, ``target``.

    ``sizes`` has a row for each source, with ``source`` (null is a source like any other)
    and ``source_size``. Sources take the weights in turn, in code point order, null last.
    All together get ``share`` times their sizes, each by its weight, but none over ``most``
    times its own size; what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighed = sizes.select("source", "source_size", weight.cast("double").alias("weight"),
                           (F.col("source_size") * most).alias("cap"))
    # A source is full once the words given out for each unit of weight reach cap / weight.
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = weighed.withColumn("level", F.col("cap") / F.col("weight")).select(
        "*", F.coalesce(F.sum("cap").over(before), F.lit(0.0)).alias("full_before"),
        F.sum("weight").over(onward).alias("weight_left"), (F.sum("source_size").over(everything) * share).alias("total"))
    full = F.col("full_before") + F.col("level") * F.col("weight_left") <= F.col("total")
    ranked = ranked.withColumn("full", full)
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(everything)
    return ranked.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(
        F.col("weight") * rest / open_weight).alias("target"))


def _copies(place: Column, expected: Column, source: Column, seed: int) -> Column:
    """Whole numbers within the piece of the document at a place (from 1) of its source's line."""
    steps = 1 << 20
    offset = F.pmod(F.xxhash64(source, F.lit(seed)), F.lit(steps)) / steps
    return F.floor(offset + place * expected) - F.floor(offset + (place - 1) * expected)


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
             seed: int = 17) -> DataFrame:
    """``docs`` with ``mix`` (in place of a column of that name), a struct of ``size``, ``source_size``, ``target`` and ``copies``.

    A document's size is its number of words; a null text has none. The choice depends
    only on the documents and the seed. A document without words adds nothing to its
    source, but may be chosen; in a source without any words none is.
    """
    sized = docs.select("*", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias(_SIZE),
                        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias(_SOURCE),
                        F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias(_SLOT))
    slots = sized.groupBy(_SOURCE, _SIZE, _SLOT).agg(F.count(F.lit(1)).alias("n"))
    sizes = slots.groupBy(_SOURCE, _SIZE).agg(F.sum("n").alias("n"))
    sources = sizes.groupBy(_SOURCE).agg(F.sum(F.col("n") * F.col(_SIZE)).alias("source_size"))
    named = sources.select(F.when(F.col(_SOURCE) != "", F.substring(_SOURCE, 2, 1 << 30)).alias("source"), "source_size")
    targets = source_targets(named, weights, share, most).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias(_SOURCE), "source_size", "target")

    def preceding(by: list[str], order: str) -> Column:
        rows = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(rows), F.lit(0))

    at_size = sizes.select(_SOURCE, _SIZE, preceding([_SOURCE], _SIZE).alias("smaller"))
    at_slot = (slots.select(_SOURCE, _SIZE, _SLOT, preceding([_SOURCE, _SIZE], _SLOT).alias("earlier"))
               .join(at_size, [_SOURCE, _SIZE]).join(targets, _SOURCE)
               .select(_SOURCE, _SIZE, _SLOT, F.struct((F.col("smaller") + F.col("earlier")).alias("before"),
                                                       "source_size", "target").alias("__at")))
    place = F.col("__at.before") + F.row_number().over(Window.partitionBy(_SOURCE, _SIZE, _SLOT).orderBy("doc_id"))
    expected = F.when(F.col("__at.source_size") > 0, F.col("__at.target") / F.col("__at.source_size")).otherwise(0.0)
    return sized.join(at_slot, [_SOURCE, _SIZE, _SLOT]).withColumn("__copies", _copies(
        place, expected, F.col(_SOURCE), seed)).select(*(F.col(f"`{c}`") for c in docs.columns if c != "mix"), F.struct(
            F.col(_SIZE).alias("size"), "__at.source_size", "__at.target", F.col("__copies").alias("copies")).alias("mix"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: every document as many times as :func:`plan_mix` says, with its columns."""
    plan = plan_mix(docs.withColumnRenamed("mix", "__own_mix"), **settings).where("mix.copies > 0")
    copy = F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int")))
    return plan.select("*", copy.alias("__copy")).drop("mix", "__copy").withColumnRenamed("__own_mix", "mix")
