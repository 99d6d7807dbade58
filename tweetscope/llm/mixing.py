"""Mixing sources to target token shares.

Every source gets a target number of words. Documents are ranked within their
source by exponential keys ``-ln(u) / weight`` (Efraimidis and Spirakis), where
``u`` is a hash of the document and ``weight`` its quality, so better documents
tend to come first. Whole epochs of the source come first; the rest of the
target goes to the documents with the smallest keys, until the running sum of
their words reaches it.

No source is ever sorted as a whole: word sums over key ranges find the range
in which the running sum crosses the target, and only that range is ranked.
What remains is one row per source, joined back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetscope.llm.texts import read_documents, set_aside, stored, word_count

# Relative weights of the sources in the order of their names, repeated.
SOURCE_WEIGHTS = (1, 2, 3)
# A source is repeated at most this often.
MAX_EPOCHS = 3
# Key ranges per source; the running sum is exact inside one of them.
KEY_RANGES = 4096


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1: the share of characters that are not rare symbols or capitals."""
    odd = F.length(text) - F.length(F.regexp_replace(text, r"[A-Z#*$%&|<>{}\\^~]", ""))
    return F.lit(1.0) - F.lit(0.9) * F.coalesce(F.try_divide(odd, F.length(text)), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   max_epochs: float = MAX_EPOCHS, share: float = 1.0) -> DataFrame:
    """Target words of each source from (source, source_size).

    Sources in code-point order (null last) weigh ``weights``, repeated, and
    share ``share`` of all words by weight. No target exceeds ``max_epochs``
    times its source; what a capped source cannot take goes to the others by
    weight. Sources are capped in the order of size per weight, so one running
    sum over the source list finds the level at which the rest settle.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * F.lit(float(max_epochs))
    ranked = (
        sizes.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                            ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("_cap", cap)
        .withColumn("_fill", F.col("_cap") / F.col("_w"))
    )
    order = Window.orderBy("_fill", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) * F.lit(float(share))
             - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_w").over(rest)
    # The level of the first source that isn't capped holds for all after it.
    open_rank = F.when(F.col("_fill") > F.col("_level"), F.col("_rank"))
    levelled = (
        ranked.withColumn("_level", level).withColumn("_rank", F.row_number().over(order))
        .withColumn("_settled", F.min_by("_level", open_rank).over(everything))
    )
    target = F.coalesce(F.least(F.col("_cap"), F.col("_settled") * F.col("_w")), F.col("_cap"))
    return levelled.select("source", "source_size", target.alias("target"))


def _keyed(documents: DataFrame, seed: int) -> DataFrame:
    """Documents with ``size``, the sampling key ``_key`` and its range ``_range``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    u = (F.pmod(F.xxhash64("doc_id", text, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return (
        documents.withColumn("size", word_count(F.col("text")))
        .withColumn("_key", -F.log(u) / quality_weight(text))
        .withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * KEY_RANGES).cast("int"))
    )


def take_words(documents: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_epochs: float = MAX_EPOCHS,
               share: float = 1.0, seed: int = 7) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (words) to every document.

    ``taken`` counts repeats: whole epochs of the source, then the documents
    with the smallest keys. The document at which the target is reached gives
    only its first words, so a source's sum is its target rounded to a word.
    Documents with equal keys (repeated rows) share what is left equally,
    rounded down. A null source is a source of its own; null and empty texts
    have size 0 and give nothing. An empty table gives an empty table. Columns
    of the input named like an added one are replaced.
    """
    clash = [c for c in documents.columns if c.lower() in ("size", "source_size", "target", "taken")]
    documents, own = set_aside(documents.drop(*clash), "doc_id", "text", "source")
    keyed = _keyed(documents, seed)
    narrow = stored(keyed.select("source", "_range", "_key", "size"), "mixing-keys")
    ranges = stored(narrow.groupBy("source", "_range").agg(F.sum("size").alias("_words")), "mixing-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_words").alias("source_size")),
                             weights, max_epochs, share)
    whole = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.try_divide(whole, "source_size"))).otherwise(0).cast("long")
    plan = targets.withColumn("_epochs", epochs).withColumn("_left", whole - F.col("_epochs") * F.col("source_size"))

    def crossed(sums: DataFrame, order: str) -> DataFrame:
        """Rows (one per source) in which the running sum of words passes ``_left``."""
        upto = F.sum("_words").over(Window.partitionBy("source").orderBy(order))
        before = F.col("_upto") - F.col("_words")
        return (
            sums.withColumn("_upto", upto).where((F.col("_upto") > F.col("_left")) & (before <= F.col("_left")))
            .withColumn("_left", F.col("_left") - before)
        )

    def of_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        right = right.withColumnRenamed("source", "_source")
        return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")

    crossing = stored(crossed(of_source(ranges, plan), "_range").select(
        "source", F.col("_range").alias("_crossed"), "_left"), "mixing-crossing")
    inside = (
        of_source(narrow, crossing).where("_range = _crossed")
        .groupBy("source", "_key", "_left").agg(F.sum("size").alias("_words"))
    )
    last = crossed(inside, "_key").select("source", F.col("_key").alias("_last"), (F.col("_left") / F.col("_words")).alias("_part"))
    # One row per source: whole epochs, the last key taken and the part of it.
    rule = stored(of_source(plan, last, "left").select("source", "source_size", "target", "_epochs", "_last", "_part"),
                  "mixing-rule")
    fraction = (
        F.when(F.col("_key") < F.col("_last"), F.col("size"))
        .when(F.col("_key") == F.col("_last"), F.floor(F.col("size") * F.col("_part") + 1e-6))
        .otherwise(0)
    )
    taken = F.col("_epochs") * F.col("size") + F.coalesce(fraction, F.lit(0))
    return of_source(keyed, rule).select(
        *own, "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mixed_texts(taken: DataFrame) -> DataFrame:
    """The mix itself: one row for each copy of a document, with the text taken.

    Adds ``copy`` (from 0), in place of an input column of that name. A document
    that is cut keeps its first words and the white space between them.
    """
    taken = taken.drop(*[c for c in taken.columns if c.lower() == "copy"])
    copies = F.ceil(F.try_divide("taken", "size")).cast("int")
    rows = taken.where(F.col("taken") > 0).select("*", F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"))
    left = F.least(F.col("size"), F.col("taken") - F.col("copy") * F.col("size")).cast("int")
    # Splitting behind each word keeps the white space in front of the next.
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(left == F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(pieces, F.lit(1), left), ""))
    return rows.withColumn("text", text)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each stored document the mix of all sources takes."""
    return take_words(read_documents(spark, tables_dir, "doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
