"""Sampling and screening methods for selecting filings and taxpayers to audit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxloom.functions.amounts import amount_name, safe_divide
from taxloom.operators.components import connected_components
from taxloom.operators.joins import broadcast_if_small, salted_join
from taxloom.operators.ordering import number_in_groups
from taxloom.operators.rules import AMOUNT_RULES
from taxloom.operators.validation import breaks
from taxloom.schema import AMOUNT_COLUMNS, KEY_COLUMNS, ValidationStatus
from taxloom.sources.scratch import save


def draw_audit_sample(filings: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """Sample one in ``one_in`` filings, rounded up, stratified by year and validation status.

    Rows are selected by a hash of the id, so the sample is deterministic for a given input and seed.
    """
    strata_cols = ["ejercicio", "estadovalidacion"]
    id_hash = F.xxhash64(F.lit(seed), "id_declaracion").alias("lot")
    sample_size = F.expr(f"(group_size + {one_in - 1:d}) div {one_in:d}")
    hashed = filings.select("id_declaracion", *strata_cols, id_hash)
    return (
        number_in_groups(hashed, strata_cols, ["lot", "id_declaracion"], "position")
        .filter(F.col("position") <= sample_size)
        .select(
            "id_declaracion",
            *strata_cols,
            F.col("group_size").alias("stratum_size"),
            safe_divide("group_size", sample_size).alias("weight"),
        )
    )


def group_by_identical_amounts(filings: DataFrame) -> DataFrame:
    """Group taxpayers linked, directly or transitively, by identical yearly income and deductions."""
    join_keys = ["ejercicio", "it_aa", "td_aa"]
    amounts = filings.filter("it_aa > 0 and td_aa > 0").select("rfc_anon", *join_keys)
    shared_amounts = (
        amounts.groupBy(join_keys)
        .agg(F.min("rfc_anon").alias("first"), F.max("rfc_anon").alias("last"))
        .filter("first < last")
    )
    # Link each taxpayer to the lowest id with the same amounts to avoid generating all pairs.
    edges = (
        salted_join(amounts, shared_amounts, join_keys, "inner", spread_by="rfc_anon")
        .filter("rfc_anon != first")
        .selectExpr("first as a", "rfc_anon as b")
    )
    members = save(connected_components(save(edges)))
    groups = members.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(
        members, groups, ["label"], "inner", spread_by="node"
    ).selectExpr("node as rfc_anon", "group_id", "group_size")


def score_filing_anomalies(filings: DataFrame) -> DataFrame:
    """Compute an anomaly score for each valid filing relative to its peer group.

    Peers have incomes of the same order of magnitude. For each amount, the peer baseline models
    how often it is declared and, when declared, its ratio to income. ``score`` is the total
    surprisal, in nats, of the 36 amounts; ``top_amount`` names the largest contributor.
    """
    valid_filings = filings.filter(
        (F.col("estadovalidacion") == ValidationStatus.VALID) & ~breaks(*AMOUNT_RULES)
    )
    amounts = F.expr(f"cast(array({', '.join(AMOUNT_COLUMNS)}) as array<double>)")
    income = F.greatest(F.col("values")[0], F.lit(1.0))
    # log(0) is null, so zero and missing amounts are both treated as undeclared.
    features = save(
        valid_filings.withColumn("values", amounts).select(
            "id_declaracion",
            *KEY_COLUMNS,
            F.floor(F.log10(income)).cast("int").alias("peer_group"),
            F.transform("values", lambda value: F.log(F.abs(value) / income)).alias(
                "sizes"
            ),
        )
    )

    def surprisal(log_ratio: Column, baseline: Column) -> Column:
        # Use Student's t with four degrees of freedom so a single outlier cannot dominate the score.
        penalty = 2.5 * F.log1p(
            F.pow(log_ratio - baseline.mean, 2) / baseline.variance / 4
        )
        return F.coalesce(penalty - F.log(baseline.share), -F.log1p(-baseline.share))

    top_index = F.array_position("surprises", F.array_max("surprises")).cast("int") - 1
    return (
        features.join(
            broadcast_if_small(save(_compute_peer_baselines(features))), "peer_group"
        )
        .withColumn("surprises", F.zip_with("sizes", "norms", surprisal))
        .select(
            "id_declaracion",
            *KEY_COLUMNS,
            "peer_group",
            F.aggregate("surprises", F.lit(0.0), lambda acc, x: acc + x).alias("score"),
            amount_name(top_index).alias("top_amount"),
        )
    )


def _compute_peer_baselines(features: DataFrame) -> DataFrame:
    """Compute per-amount baselines (``norms``) for each peer group.

    The estimates are smoothed so that small groups are scored leniently.
    """
    declared_count = F.count("size")
    baseline = F.struct(
        "place",
        ((declared_count + 1) / (F.count("*") + 2)).alias("share"),
        F.avg("size").alias("mean"),
        ((F.var_pop("size") * declared_count + 1) / (declared_count + 1)).alias(
            "variance"
        ),
    )
    return (
        features.select("peer_group", F.posexplode("sizes").alias("place", "size"))
        .groupBy("peer_group", "place")
        .agg(baseline.alias("norm"))
        .groupBy("peer_group")
        .agg(F.sort_array(F.collect_list("norm")).alias("norms"))
    )
