"""Mix documents to target weights over a tree of domains, languages and sources.

A token budget flows from the root to the leaves, split by weight. A part of the tree that
has too few tokens takes what it has, and its shortage goes to its siblings; only what they
cannot take either goes to those of its parent. A leaf repeats whole epochs as far as its
budget allows. For the rest it takes the first documents of one more epoch, in an order that
the seed, the epoch and the document's id decide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.session import materialize

LEVELS = ("domain", "lang", "source")
# Language weights of a multilingual corpus. Parts without a weight count by their tokens.
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
# The budget in tokens, as a multiple of those there are, and how often a text may repeat.
EPOCHS = 1.4
MAX_EPOCHS = 3
SEED = 17
# Ranges that an epoch's order is cut into to add up tokens in parallel.
RANGES = 1024
SPAN = 1 << 40


def token_estimate(text: Column) -> Column:
    """Tokens of a text, at four bytes each; null has none."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def share_out(parts: DataFrame, parent: Sequence[str], budget: str) -> DataFrame:
    """Split each parent's `budget` among its parts by `weight`, none above its `limit`.

    Adds `share`. Parts are filled in the order of limit by weight: as long as one would get
    more than its limit, it gets the limit, and the others share the rest by weight."""
    filling = Window.partitionBy(*parent).orderBy(F.col("limit") / F.col("weight"), F.col("path"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    others = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    family = Window.partitionBy(*parent)
    level = (F.col(budget) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(others)
    full = parts.withColumn("full", F.col("limit") <= F.col("weight") * level * (1 + 1e-12))
    spent = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(family), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
    share = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * (F.col(budget) - spent) / open_weight)
    return full.withColumn("share", share).drop("full")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: dict[str, dict[str, float]], epochs: float, max_epochs: float) -> DataFrame:
    """Add `budget` to each leaf (levels, tokens). `weights` gives them by level and name."""
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    known = leaves.where("tokens > 0").withColumn("budget", F.lit(float(total) * min(epochs, max_epochs)))
    for depth, level in enumerate(levels):
        above, here = list(levels[:depth]), list(levels[:depth + 1])
        parts = known.groupBy(*here).agg(F.sum("tokens").cast("double").alias("tokens"), F.first("budget").alias("budget"))
        given = weights.get(level, {})
        # Named parts weigh as told against each other; with the tokens of all named ones
        # they stand beside parts that count by their tokens.
        told = F.coalesce(*(F.when(F.col(level) == name, F.lit(float(x))) for name, x in given.items()), F.lit(None).cast("double"))
        family = Window.partitionBy(*above)
        parts = parts.withColumn("told", told)
        named = F.sum(F.when(F.col("told").isNotNull(), F.col("tokens"))).over(family) / F.sum("told").over(family)
        parts = parts.withColumn("weight", F.coalesce(F.col("told") * named, F.col("tokens")))
        parts = parts.withColumn("limit", F.col("tokens") * max_epochs).withColumn("path", F.concat_ws("/", *here))
        shared = share_out(parts, above, "budget").select(*here, F.col("share").alias("budget"))
        known = known.drop("budget").join(shared, here)
    return known


def mix(
    docs: DataFrame,
    levels: Sequence[str] = LEVELS,
    weights: dict[str, dict[str, float]] = {"lang": LANGUAGE_WEIGHTS},
    epochs: float = EPOCHS,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    epoch_column: str = "mix_epoch",
) -> DataFrame:
    """The chosen rows of `docs`, each as often as it was chosen, with `epoch_column` counting from 0.

    A null level value is the part `unknown`. A part without tokens gives nothing; elsewhere
    a document without text goes with the order like any other. Repeated rows are chosen
    together, and so are rows without an id that have the same text. The budget is met to
    within one document of each leaf.
    """
    names = [f"_level_{i}" for i in range(len(levels))]
    tokens = token_estimate(F.col(text_column))
    leaf = [F.coalesce(F.col(level).cast("string"), F.lit("unknown")).alias(name) for level, name in zip(levels, names)]
    # What tells a row from others: its id, or without one its text.
    other = F.when(F.col(id_column).isNull(), F.xxhash64(text_column))
    marked = docs.select("*", *leaf, F.col(id_column).alias("_id"), other.alias("_other"))
    slim = materialize(marked.select(*names, "_id", "_other", tokens.alias("tokens")))
    by_name = {name: weights.get(level, {}) for level, name in zip(levels, names)}
    budgets = leaf_budgets(slim.groupBy(*names).agg(F.sum("tokens").alias("tokens")), names, by_name, epochs, max_epochs)
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    budgets = materialize(
        budgets.select(*names, whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest"))
    )

    def place(whole: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), whole, "_id", "_other"), F.lit(SPAN))

    # Where each leaf's last epoch ends: first the range of places, then the place in it.
    last = slim.join(budgets, names).select(*names, "rest", "tokens", place("whole").alias("place"))
    last = last.withColumn("range", F.floor(F.col("place") / (SPAN // RANGES)))
    sums = last.groupBy(*names, "rest", "range").agg(F.sum("tokens").alias("sum"))
    through = F.sum("sum").over(Window.partitionBy(*names).orderBy("range"))
    ends = sums.withColumn("before", through - F.col("sum")).where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("sum") > F.col("rest")))
    ends = materialize(ends.select(*names, "range", "before"))
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy(*names, "range").orderBy("place"))
    inside = last.join(ends, [*names, "range"]).withColumn("running", running).where("running <= rest")
    inside = inside.groupBy(*names).agg(F.max("place").alias("inside"))
    cut = ends.join(inside, names, "left").select(*names, F.coalesce("inside", F.col("range") * (SPAN // RANGES) - 1).alias("cut"))
    plan = budgets.join(cut, names, "left").select(*names, F.col("whole").alias("_whole"), F.coalesce("cut", F.lit(-1)).alias("_cut"))
    plan = materialize(plan)

    copies = (F.col("_whole") + (place("_whole") <= F.col("_cut")).cast("long")).cast("int")
    chosen = marked.join(plan, names).withColumn("_copies", copies).where("_copies > 0")
    return chosen.select(*docs.columns, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias(epoch_column))


def with_domain(docs: DataFrame, name: str = "domain") -> DataFrame:
    """Add the column `name`: the letters that a source's name begins with."""
    return docs.withColumn(name, F.nullif(F.regexp_extract("source", r"^\p{L}+", 0), F.lit("")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a training run over `documents` reads: (doc_id, domain, lang, source, tokens, mix_epoch)."""
    chosen = mix(with_domain(spark.read.parquet(f"{folder}/documents.parquet")))
    return chosen.select("doc_id", "domain", "lang", "source", token_estimate(F.col("text")).alias("tokens"), "mix_epoch")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents until their sources have the target weights.

    Columns keep their names and values, also one named `domain` or `mix_epoch`."""
    mixed = mix(with_domain(docs, "_domain"), ("_domain", *LEVELS[1:]), epoch_column="_epoch")
    return mixed.select(*docs.columns)
