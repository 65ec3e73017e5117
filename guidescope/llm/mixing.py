"""Mix sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, and again for a second
pass.  A document's virtual finish time is the number of tokens its source has
queued up to its end, divided by the source's weight.  Served in the order of
those times, all sources advance at their weights' pace until one has been
taken in full, whose share then goes to the others.  The mix is this queue up to
the finish time at which its token budget ends; a document being served at that
moment counts with the tokens it has received.

Documents without words, and with null texts, have size 0 and are not taken.
A null source is a source of its own, last in order.  Ties in the shuffled order
go by document key.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from guidescope.llm.row_keys import with_row_key
from guidescope.session import materialize

# A document is any source's at most this many times.
PASSES = 2
# Each source's shuffled queue is summed up in this many pieces, so no task holds a whole source.
PIECES = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the control characters 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], budget_share: float) -> DataFrame:
    """One row per source: size, weight, target, and the budget's end in virtual time.

    Sources in code-point order, null last, take the weights in turn.  A source
    is used up at virtual time ``PASSES * size / weight``.  Sorted by that time,
    the budget ends before the first source that outlives its even pace.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_end = Window.orderBy("used_up", F.col("source").asc_nulls_last())
    before, rest = by_end.rowsBetween(Window.unboundedPreceding, -1), by_end.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("used_up", PASSES * F.col("source_size") / F.col("weight"))
        .withColumn("budget", budget_share * F.sum("source_size").over(everything))
        .withColumn("pace_end", (F.col("budget") - PASSES * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(rest))
        .withColumn("place", F.row_number().over(by_end))
        .withColumn("first", F.min(F.when(F.col("pace_end") <= F.col("used_up"), F.struct("place", "pace_end"))).over(everything))
        .withColumn("end", F.coalesce("first.pace_end", F.max("used_up").over(everything)))
        .withColumn("target", F.least(PASSES * F.col("source_size"), F.col("weight") * F.col("end")).cast("double"))
        .select("source", "source_size", "weight", "end", "target")
    )


def fair_queue(docs: DataFrame, weights: list[float], budget_share: float, seed: int = 0, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """(key, source, pass, size, source_size, target, taken, finish) of all documents, once for each pass.

    ``finish`` is the document's place in the mix.
    """
    sizes = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    sizes = sizes.withColumn("order", F.xxhash64("key", F.lit(seed))).withColumn("piece", F.pmod(F.shiftright("order", 40), F.lit(PIECES)))
    # Words are counted once, in the only pass over the texts.
    sizes = materialize(sizes)
    targets = source_targets(sizes, weights, budget_share)
    pieces = (
        sizes.groupBy("source", "piece").agg(F.sum("size").alias("piece_size"))
        .withColumn("queued", F.sum("piece_size").over(Window.partitionBy("source").orderBy("piece")) - F.col("piece_size"))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("source").alias("of"), F.col("piece").alias("at"), "queued", "source_size", "weight", "end", "target")
    )
    in_piece = Window.partitionBy("source", "piece").orderBy("order", "key").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sizes.withColumn("up_to", F.sum("size").over(in_piece))
        .join(pieces, F.col("source").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("at")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(PASSES - 1))))
        .withColumn("served", F.col("pass") * F.col("source_size") + F.col("queued") + F.col("up_to"))
        .withColumn("finish", F.col("served") / F.col("weight"))
        # What is served after the end of the budget is not taken.
        .withColumn("late", F.round((F.col("finish") - F.col("end")) * F.col("weight")).cast("long"))
        .withColumn("taken", F.col("size") - F.least("size", F.greatest(F.lit(0), "late")))
        .select(F.col("key").alias(key), F.col("source").alias(source), "pass", "size", "source_size", "target", "taken", "finish")
    )


def mix_documents(docs: DataFrame, weights: list[float], budget_share: float, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """The documents of the mix with all their columns; one taken twice stands there twice.

    A document that the end of the budget cuts is in the mix if at least half of it was taken.
    Every row is queued on its own, also where keys are missing or repeated.
    """
    rows, row = with_row_key(docs, key)
    chosen = fair_queue(rows, weights, budget_share, seed, row).where((F.col("taken") > 0) & (2 * F.col("taken") >= F.col("size")))
    copies = chosen.groupBy(F.col(row).alias("__key")).agg(F.size(F.collect_set("pass")).alias("__copies"))
    return (
        rows.join(copies, F.col(row) == F.col("__key"))
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .select(*[rows[c] for c in docs.columns])
    )
