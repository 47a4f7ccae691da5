"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source queues its documents in random order, once per epoch. A document's virtual finish time
is its source's cumulative word count, including that document, divided by the source's target.
When sorted by finish time, every prefix of the mix preserves the source proportions, so the mix
can simply be truncated at the budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxloom.llm.frames import ROW_KEY, join_on_row_key, materialize, with_row_key
from taxloom.llm.texts import WORD_PATTERN
from taxloom.operators.joins import salted_join
from taxloom.operators.ordering import number_rows, running_totals


@dataclass(frozen=True)
class MixSettings:
    """Source weights and size limits for a mix.

    ``weights`` is either a mapping by source (unlisted sources get 0) or a list assigned
    round-robin to the sources, sorted by code point with nulls last. The total word budget is
    ``budget`` times the corpus word count. Each source is capped at ``max_epochs`` times its own
    word count, and any shortfall is redistributed among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Return the sampling plan, with one row per input document.

    The columns are ``doc_id``, ``source``, ``size`` (word count), the source's ``source_size`` and
    ``target``, ``positions`` (zero-based positions in the mix) and ``taken`` (words sampled).

    A null source is treated as a separate source. Null and empty texts have size 0 and are never
    sampled; long texts are never truncated. Null or duplicate IDs get no special handling. Ties in
    finish time are broken by source order, so results are deterministic. Other columns are
    ignored, and empty input gives an empty plan.
    """
    return _build_plan(docs, settings).drop(ROW_KEY)


def mix_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Return each row once for every time ``plan_mix`` samples it, with ``mix_position`` added."""
    positions_df = _build_plan(docs, settings).select(
        ROW_KEY, F.explode("positions").alias("mix_position")
    )
    return join_on_row_key(docs, positions_df, "source")


def _build_plan(docs: DataFrame, settings: MixSettings) -> DataFrame:
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    sizes_df = with_row_key(
        docs.select("doc_id", "source", "text", word_count.alias("size")), "source"
    )
    # Wrap the source in a struct to make the join key null-safe.
    sizes_df = materialize(
        sizes_df.drop("text").withColumn("queue", F.struct("source"))
    )
    targets_df, word_budget = _compute_source_targets(sizes_df, settings)
    sizes_df = salted_join(sizes_df, targets_df, ["queue"], "inner", spread_by=ROW_KEY)

    candidates_df = sizes_df.filter("size > 0 and target > 0").select(
        ROW_KEY,
        "place",
        "size",
        "target",
        F.explode(F.sequence(F.lit(1), F.lit(settings.max_epochs))).alias("epoch"),
    )
    randomised_df = candidates_df.withColumn(
        "draw", F.xxhash64(F.lit(settings.seed), "epoch", ROW_KEY)
    )
    finish_times_df = running_totals(
        randomised_df, ["place"], ["epoch", "draw", ROW_KEY], ["size"]
    ).selectExpr(
        ROW_KEY, "place", "size", "1L as count", "running_size / target as finish"
    )
    scheduled_df = running_totals(
        materialize(finish_times_df), [], ["finish", "place"], ["size", "count"]
    )
    positions_df = (
        scheduled_df.filter(F.col("running_size") <= word_budget)
        .groupBy(ROW_KEY)
        .agg(
            F.sort_array(F.collect_list(F.col("running_count") - 1)).alias("positions")
        )
    )
    return (
        sizes_df.join(positions_df, ROW_KEY, "left")
        .withColumn("positions", F.coalesce("positions", F.array()))
        .withColumn("taken", F.col("size") * F.size("positions"))
        .drop("queue", "place")
    )


def _compute_source_targets(
    sizes_df: DataFrame, settings: MixSettings
) -> tuple[DataFrame, float]:
    """Return each source's sort position, size and target, along with the total word budget."""
    sources_df = sizes_df.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources_df = number_rows(sources_df, [F.asc_nulls_last("queue.source")], "place")
    weight = _source_weight(settings.weights)
    max_words = F.col("source_size") * settings.max_epochs

    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = max_words <= weight * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.zeroifnull(F.sum("source_size")),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        fair_share = (settings.budget * total_words - capped_words) / uncapped_weight
        words_per_weight = max(words_per_weight, fair_share)
        prev_num_capped = num_capped
    target = F.least(max_words.cast("double"), weight * words_per_weight)
    return sources_df.withColumn("target", target), settings.budget * total_words


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        weight_idx = ((F.col("place") - 1) % len(weights)).cast("int")
        return F.get(F.lit([float(weight) for weight in weights]), weight_idx)
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(by_source)).cast("array<string>"), F.lit(list(by_source.values()))
    )
    source = F.col("queue.source")
    return F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
        F.coalesce(F.try_element_at(weight_map, source), F.lit(0.0))
    )
