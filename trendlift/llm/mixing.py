"""Weighted source mixing with hash-based sampling.

Each document gets a sample hash derived from its id. A source's target is met with full epochs plus
the documents whose hash is below a threshold. The threshold comes from a histogram of word counts
by source and hash prefix; only the bucket containing the target is refined with further bits.
Documents are never sorted, and sampling the mix is a filter.

Thresholds increase with the budget, so a smaller budget's mix is a subset of every larger one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlift.llm.columns import null_safe_key, row_struct, word_count
from trendlift.operators.windows import with_row_index
from trendlift.sources.scratch import lookup_join, materialize, stored_result

_SAMPLE_HASH_BITS = 60
_BITS_PER_PASS = 10


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` in words (0 for null text).

    Planning needs only these columns, so the text is scanned once. A table with sizes in another
    unit, such as token counts, works equally well.
    """
    return materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_row_index(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight = F.get(
        F.lit([float(w) for w in weight_cycle]),
        (F.col("place") % len(weight_cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


@stored_result
def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``epochs`` and ``threshold`` per source and ``budget``.

    A budget is a multiple of the total corpus size, allocated in proportion to ``weights``. Each
    target is capped at ``max_epochs`` times its source's size. The excess is redistributed to the
    other sources by weight, or left unallocated once all are capped. A source's sampled size is
    within half a document of its target.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    duplicate weight entries are summed. Rows with the same id, including null, have the same hash
    and are sampled together.
    """
    if not budgets or min(budgets) < 0 or not 0 < max_epochs < math.inf:
        raise ValueError("give budgets of at least 0 and a positive, finite max_epochs")
    positive_weights = weights.filter(
        F.nanvl(F.col("weight").cast("double"), F.lit(0.0)) > 0
    )
    sources = materialize(
        sizes.groupBy(_source_key())
        .agg(F.zeroifnull(F.sum("size")).alias("source_size"))
        .join(
            positive_weights.groupBy(_source_key()).agg(
                F.sum("weight").alias("weight")
            ),
            "group",
            "left",
        )
        .withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    budget_targets = [
        F.struct(
            F.lit(budget).alias("budget"), _target(sources, budget).alias("target")
        )
        for budget in sorted(set(map(float, budgets)))
    ]
    target_size = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    targets = sources.select(
        "group", "source_size", F.inline(F.array(*budget_targets))
    ).withColumns(
        {
            "epochs": F.call_function("div", target_size, epoch_size),
            "need": target_size % epoch_size,
        }
    )
    hashed_docs = sizes.filter("size > 0").select(
        _source_key(), "size", _sample_hash(F.lit(seed)).alias("draw")
    )
    return (
        targets.join(
            _find_sampling_thresholds(hashed_docs, targets), ["group", "budget"], "left"
        )
        .withColumns({"threshold": F.zeroifnull("threshold"), "seed": F.lit(seed)})
        .drop("need")
    )


def mix_report(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Report ``copies`` and the sampled size (``taken``) per row of ``sizes`` and per budget."""
    return lookup_join(
        sizes.select("doc_id", "source", "size", _source_key()), plan, "group"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (_copy_count() * F.col("size")).alias("taken"),
        "source",
        "budget",
        _copy_count().alias("copies"),
    )


def sample_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the sampled documents, with one row per ``budget`` and ``epoch`` they appear in."""
    docs_with_plan = lookup_join(
        docs.select(row_struct(), "doc_id", _source_key()), plan, "group"
    )
    epoch = F.explode(F.sequence(F.lit(1).cast("long"), _copy_count()))
    sampled_docs = docs_with_plan.filter(_copy_count() > 0).withColumn("epoch", epoch)
    row = (
        F.col("row")
        .withField("budget", F.col("budget"))
        .withField("epoch", F.col("epoch"))
    )
    return sampled_docs.select(row.alias("row")).select("row.*")


def _source_key() -> Column:
    return null_safe_key(F.col("source")).alias("group")


def _sample_hash(seed: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", seed), 64 - _SAMPLE_HASH_BITS)


def _copy_count() -> Column:
    return F.col("epochs") + (_sample_hash(F.col("seed")) < F.col("threshold")).cast(
        "long"
    )


def _target(sources: DataFrame, budget: float) -> Column:
    """Compute target sizes by water-filling, reallocating any excess to uncapped sources."""
    size_per_weight = 0.0
    weight = F.col("weight").cast("double")
    cap = F.col("cap")
    while True:
        is_capped = weight * size_per_weight >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (candidate := (budget * total_size - capped_size) / uncapped_weight)
            <= size_per_weight
        ):
            return F.least(F.zeroifnull(weight) * size_per_weight, cap)
        size_per_weight = candidate


def _find_sampling_thresholds(hashed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """For each target, find the hash threshold whose sampled size is closest to ``need``."""
    pending = targets.filter("need > 0").select(
        "group", "budget", "need", F.lit(0).alias("stem")
    )
    cumulative_window = Window.partitionBy("group", "budget").orderBy("bucket")
    hash_bounds = (F.min("draw").alias("low"), F.max("draw").alias("top"))
    resolved = []
    for shift in reversed(range(0, _SAMPLE_HASH_BITS, _BITS_PER_PASS)):
        bucket = F.shiftright("draw", shift)
        histogram = (
            hashed_docs.groupBy("group", bucket.alias("bucket"))
            .agg(F.sum("size").alias("size"), *hash_bounds)
            .withColumn("stem", F.shiftright("bucket", _BITS_PER_PASS))
        )
        boundary_buckets = materialize(
            histogram.join(pending, ["group", "stem"])
            .withColumn(
                "need",
                F.col("need") - F.sum("size").over(cumulative_window) + F.col("size"),
            )
            .filter("need > 0 AND need <= size")
        )
        threshold = F.col("low") + (2 * F.col("need") >= F.col("size")).cast("long")
        single_hash_buckets = boundary_buckets.filter("low = top")
        resolved.append(
            single_hash_buckets.select("group", "budget", threshold.alias("threshold"))
        )
        pending = boundary_buckets.filter("low < top").select(
            "group", "budget", "need", F.col("bucket").alias("stem")
        )
        if pending.isEmpty():
            break
        hashed_docs = hashed_docs.withColumn("stem", bucket)
        hashed_docs = materialize(
            lookup_join(hashed_docs, pending, ["group", "stem"], "left_semi")
        )
    return reduce(DataFrame.union, resolved)
