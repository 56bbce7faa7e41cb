"""Anomaly scoring for batch outliers that pass every rule, such as a shifted decimal point.

The baseline is a median and an IQR-based spread per feedstock and feature, so it is robust to
outliers in the training data. A batch's score is the largest absolute robust z-score among its
features. That feature is reported too, so a reviewer knows where to look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotcheck.functions.cells import or_empty
from lotcheck.functions.sql import record, string_array
from lotcheck.operators.frames import aggregate, alias_exprs
from lotcheck.operators.joins import lookup_join
from lotcheck.operators.quantiles import describe
from lotcheck.schema import ROW_ID
from lotcheck.scratch import materialize

ANOMALY_THRESHOLD = 5.0
MIN_BATCHES = 30

_OUTPUT_KG = "double(biochar_amount_kg)"
_CARBON_KG = f"({_OUTPUT_KG} * carbon_content_pct / 100)"
_TEMPERATURES = "temp_1, temp_2, temp_3"

# Features that are stable for a kiln regardless of batch size, in units where 0.01 is negligible.
FEATURES = {
    "conversion_pct": f"try_divide(100 * {_OUTPUT_KG}, feedstock_amount)",
    "kg_per_bag": f"try_divide({_OUTPUT_KG}, number_of_bags)",
    "carbon_pct": "carbon_content_pct",
    "co2e_per_tonne_carbon": f"try_divide(1000 * co2e_persistent, {_CARBON_KG})",
    "co2e_100_per_tonne_carbon": f"try_divide(1000 * co2e_100, {_CARBON_KG})",
    "ch4_per_tonne": f"try_divide(1000 * ch4, {_OUTPUT_KG})",
    "electricity_per_tonne": f"try_divide(1000 * electricity_emission, {_OUTPUT_KG})",
    "lowest_temperature": f"least({_TEMPERATURES})",
    "highest_temperature": f"greatest({_TEMPERATURES})",
}

# A normal distribution's interquartile range in standard deviations.
_IQR_PER_STDDEV = 1.349
# Values calculated by the entry form barely vary, so floor the spread to avoid flagging rounding.
_MIN_SPREAD = "greatest(0.02 * abs(q2), 0.01)"


def batch_features(batches: DataFrame) -> DataFrame:
    """Compute a ``features`` array for each typed batch, in the order of ``FEATURES``."""
    rounded = ", ".join(
        f"rint(100 * double({expr})) / 100" for expr in FEATURES.values()
    )
    features = f"array({rounded}) AS features"
    return batches.selectExpr(ROW_ID, "activity_id", "feedstock_type", features)


def fit_baselines(features: DataFrame, min_batches: int = MIN_BATCHES) -> DataFrame:
    """Compute the median (``usual``) and ``spread`` of each feature per feedstock.

    The feedstock ``''`` holds the global baseline over all batches. It is the fallback for
    feedstocks that are unseen or have fewer than ``min_batches`` values.
    """
    feedstock_groups = (
        f"explode(array_distinct(array({or_empty('feedstock_type')}, ''))) AS feedstock"
    )
    values = features.selectExpr(
        feedstock_groups, "posexplode(features) AS (place, value)"
    )
    quartiles = describe(values, ["feedstock", "place"], "value")
    return quartiles.filter(
        f"feedstock = '' OR value_count >= {min_batches:d}"
    ).selectExpr(
        "feedstock",
        *alias_exprs(
            feature=f"{string_array(FEATURES)}[place]",
            usual="q2",
            spread=f"greatest((q3 - q1) / {_IQR_PER_STDDEV}, {_MIN_SPREAD})",
        ),
    )


def score_batches(
    features: DataFrame, baselines: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Replace each batch's features with its score, most anomalous feature and baseline value.

    A batch whose features are all null scores 0.
    """
    # A feedstock has one entry per feature, so its map stays small.
    baseline_map = "map_from_entries(collect_list((feature, (usual, spread))))"
    feedstock_baselines = materialize(
        aggregate(baselines, ["feedstock"], own=baseline_map)
    )
    global_baseline = (
        feedstock_baselines.filter("feedstock = ''").select("own").scalar()
    )
    keyed = features.selectExpr("*", "feedstock_type AS feedstock")
    joined = lookup_join(keyed, feedstock_baselines, ["feedstock"], "left").withColumn(
        "overall", global_baseline
    )

    baseline = "coalesce(own[name], overall[name])"
    score_struct = record(
        score=f"abs(value - {baseline}.usual) / {baseline}.spread",
        feature="name",
        value="value",
        usual=f"{baseline}.usual",
    )
    score_or_null = f"IF(value IS NULL OR {baseline} IS NULL, NULL, {score_struct})"
    top_feature = f"array_max(zip_with({string_array(FEATURES)}, features, (name, value) -> {score_or_null}))"
    return joined.selectExpr("*", f"{top_feature} AS oddest").selectExpr(
        *features.drop("features").columns,
        *alias_exprs(
            anomaly_score="coalesce(oddest.score, 0)",
            is_unusual=f"coalesce(oddest.score, 0) > {float(threshold)}",
            oddest_feature="oddest.feature",
            feature_value="oddest.value",
            usual_value="oddest.usual",
        ),
    )
