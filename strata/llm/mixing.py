"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words. A source whose target exceeds its size gives whole copies of
every document first. What remains is a sample of fixed size in words: documents are ranked by
random odds, ``u / (1 - u)``, divided by their inclusion odds, and taken from the front. Inclusion
odds grow with a document's length, so long documents are likelier in the sample. Documents longer
than what is still open of the target are passed over. Random numbers
come from a hash of the document: the same table gives the same mix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.frames import numbered, stored
from strata.session import source_table

#: Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and most copies of a document.
SHARE, MOST_COPIES = 1.5, 2
#: Rows of a source that are tried at once for what is open of its target; further ones follow.
FITTING_ROWS = 1000


def word_count(text: Column) -> Column:
    """Number of words that white space separates; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Targets from one row per source (source, source_size): adds ``target``.

    Sources share ``share`` of all words by weight. No target exceeds ``most`` times the source's
    size; what is cut there goes to the others by weight, until none is above.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = reduce(lambda found, i: found.when(place % len(weights) == i, weights[i]), range(1, len(weights)), F.when(place % len(weights) == 0, weights[0]))
    rows = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", F.lit(float(most)) * F.col("source_size"))
    # In order of cap by weight, the capped sources come first. The first that isn't capped sets the
    # level; those after it would set lower ones.
    up = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(up.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(up.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * share
    rows = rows.withColumn("level", (total - before) / rest)
    level = F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))).over(Window.partitionBy())
    return rows.select("source", "source_size", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"))


def copies(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each row: adds source_size, target and ``copies``.

    ``rows`` has source, size (words) and ``random``, a long that spreads evenly and names the row.
    Rows without words come last in their source's ranking, and are in the sample only by whole
    copies. A null source is a source. Repeated rows are sampled one by one.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    u = (F.pmod("random", F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)
    rank = F.when(F.col("size") > 0, u / (1 - u) / F.col("size")).otherwise(F.lit(float("inf")))
    keyed = rows.withColumns({"__id": F.monotonically_increasing_id(), "__rank": rank})
    ranked = numbered(keyed, ["source"], [F.col("__rank")], "__reach", F.col("size")).alias("r")
    t = targets.alias("t")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    found = ranked.join(t, F.col("r.source").eqNullSafe(F.col("t.source"))).select("r.*", "t.source_size", "t.target", whole.alias("__whole"))
    found = found.withColumn("__rest", F.col("target") - F.col("__whole") * F.col("source_size"))
    found = stored(found.withColumn("__front", (F.col("__reach") <= F.col("__rest")) & (F.col("size") > 0)), "ranked")
    fill = _filling(found).select(F.col("__id").alias("__fill"))
    extra = (F.col("__front") | F.col("__fill").isNotNull()).cast("long")
    return found.join(fill, F.col("__id") == F.col("__fill"), "left").select(*rows.columns, "source_size", "target", (F.col("__whole") + extra).alias("copies"))


def _filling(ranked: DataFrame) -> DataFrame:
    """__id of the rows that fill what the front of each source's ranking leaves of its target.

    They are taken down the ranking, passing over rows longer than what is still open, until none fits.
    The shortest row left is taken too if that brings the source closer to its target.
    """
    left = ranked.where("not __front and size > 0").select("source", "size", "__rank", "__id")
    end = F.max(F.when(F.col("__front"), F.col("__reach")).otherwise(F.lit(0)))
    gaps = stored(ranked.groupBy("source").agg((F.first("__rest") - end).alias("gap")), "gaps")
    first = F.row_number().over(Window.partitionBy("source").orderBy("__rank", "__id"))
    taken = None
    while True:
        unused = left if taken is None else left.join(taken, "__id", "left_anti")
        unused = unused.alias("r").join(gaps.alias("g"), F.col("r.source").eqNullSafe(F.col("g.source"))).select("r.*", "g.gap")
        fitting = unused.where("size <= gap").withColumn("__first", first).where(F.col("__first") <= FITTING_ROWS)
        # A bounded number of rows of each source.
        lists = fitting.groupBy("source", "gap").agg(F.sort_array(F.collect_list(F.struct("__rank", "__id", "size"))).alias("rows"))
        start = F.struct(F.col("gap").alias("gap"), F.array().cast("array<bigint>").alias("ids"))
        steps = F.aggregate("rows", start, lambda s, r: F.when(r["size"] <= s["gap"], F.struct((s["gap"] - r["size"]).alias("gap"), F.concat(s["ids"], F.array(r["__id"])).alias("ids"))).otherwise(s))
        found = stored(lists.select("source", steps.alias("s")).select("source", "s.gap", "s.ids"), "filling")
        if found.isEmpty():
            break
        more = found.select(F.explode("ids").alias("__id"))
        taken = more if taken is None else taken.union(more)
        after = found.select(F.col("source").alias("__source"), F.col("gap").alias("__gap"))
        gaps = gaps.join(after, F.col("source").eqNullSafe(F.col("__source")), "left").select("source", F.when(F.col("__gap").isNotNull(), F.col("__gap")).otherwise(F.col("gap")).alias("gap"))
        gaps = stored(gaps, "gaps")
    closer = unused.where(F.col("size") < 2 * F.col("gap")).groupBy("source").agg(F.min_by("__id", F.struct("size", "__rank", "__id")).alias("__id")).select("__id")
    return closer if taken is None else taken.union(closer)


def _random(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text", "source")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES, seed: int = 1) -> DataFrame:
    """The mixed corpus: each row of ``docs`` (doc_id, text, source and more) as often as it is taken."""
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "documents")
    narrow = rows.select("__row", "source", word_count(F.col("text")).alias("size"), _random(seed).alias("random"))
    often = copies(narrow, weights, share, most).where("copies > 0").select("__row", F.col("copies").alias("__copies"))
    repeated = rows.join(often, "__row").withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), "__copies")))
    return repeated.select(*(F.col(f"`{c}`") for c in docs.columns))


def run_mix(spark: SparkSession, source_dir: str, seed: int = 1) -> DataFrame:
    """How many words the mix takes of each row of ``documents``."""
    docs = source_table(spark, source_dir, "documents")
    rows = copies(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _random(seed).alias("random")))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
