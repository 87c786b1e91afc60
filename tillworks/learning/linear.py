"""Linear models over a few named features, with support for high-cardinality categoricals.

Categorical features are target-encoded: per-level effects stay in a DataFrame and are joined to
the rows, so MLlib only has to fit one coefficient per feature.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup_join
from tillworks.sources.scratch import checkpoint_eagerly, checkpointed_with

# Prior strength, in rows, for regularising coefficients towards zero. Also caps the leading feature's shrinkage.
PRIOR_ROWS = 20
# Other categoricals contribute only to the extent that their variation exceeds noise by this many standard errors.
STANDARD_ERRORS = 3


@dataclass(frozen=True)
class Features:
    """Feature expressions for a model. Null is a valid categorical level; numeric features must not be null.

    The first (leading) categorical feature always contributes; the others must be statistically significant.
    """

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column] = field(default_factory=dict)


def with_predicted_probability(
    scoring_df: DataFrame,
    training_df: DataFrame,
    features: Features,
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Add the probability that a label is true, using logistic regression on smoothed log odds and numeric features."""
    levels = {
        f"{name}_level": _level(expr) for name, expr in features.categories.items()
    }
    inputs = levels | {f"{name}_input": expr for name, expr in features.numbers.items()}
    grouped_df, mean, variance, row_count = _aggregate_training_data(
        training_df, inputs, label_col
    )
    if mean in (0, 1):
        # The training data is empty or has a single class, so predict a constant.
        return scoring_df.withColumn(output_col, F.lit(mean))

    residuals_df = grouped_df.withColumn("excess", F.col("label") - mean).unpivot(
        ["rows", "excess"], [*levels], "of", "level"
    )
    effects_df = _estimate_shrunk_effects(
        residuals_df, variance, leading=next(iter(levels))
    )
    log_odds_ratio = F.log(
        (mean + F.col("effect")) / (1 - mean - F.col("effect")) * ((1 - mean) / mean)
    )

    def with_log_odds(df: DataFrame) -> DataFrame:
        for level_col in levels:
            encoding_df = effects_df.filter(F.col("of") == level_col).select(
                F.col("level"), log_odds_ratio
            )
            df = lookup_join(
                df, encoding_df.toDF(level_col, f"{level_col}_odds"), level_col
            )
        return df

    terms = [
        F.zeroifnull(f"{column}_odds" if column in levels else column).cast("double")
        for column in inputs
    ]
    examples_df = with_log_odds(grouped_df).select(
        "rows", "label", array_to_vector(F.array(*terms)).alias("features")
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="rows", regParam=PRIOR_ROWS / row_count, tol=1e-4
    )
    model = estimator.fit(checkpoint_eagerly(examples_df))
    logit = sum(
        (weight * term for weight, term in zip(model.coefficients.tolist(), terms)),
        F.lit(model.intercept),
    )
    return with_log_odds(scoring_df.withColumns(inputs)).select(
        *scoring_df.columns, (1 / (1 + F.exp(-logit))).alias(output_col)
    )


def with_predicted_mean(
    scoring_df: DataFrame,
    training_df: DataFrame,
    group_col: str,
    adjustment_col: str,
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Add the unsmoothed mean label of each row's group, adjusted for a second categorical feature.

    Unseen groups fall back to the global mean. The adjustment is the mean residual per level of
    ``adjustment_col``, shrunk towards zero according to its statistical significance.
    """
    inputs = {
        "group_level": _level(F.col(group_col)),
        "level": _level(F.col(adjustment_col)),
    }
    grouped_df, mean, variance, row_count = _aggregate_training_data(
        training_df, inputs, label_col
    )
    group_means_df, stats = checkpointed_with(
        grouped_df.groupBy("group_level").agg(
            F.sum("rows").alias("size"), _weighted_mean("label").alias("group_mean")
        ),
        explained=F.zeroifnull(
            F.sum(F.col("size") * (F.col("group_mean") - mean) ** 2)
        ),
    )
    residuals_df = lookup_join(grouped_df, group_means_df, "group_level").select(
        F.lit(adjustment_col).alias("of"),
        "level",
        "rows",
        (F.col("label") - F.col("group_mean")).alias("excess"),
    )
    effects_df = _estimate_shrunk_effects(
        residuals_df, max(variance - stats["explained"] / max(row_count, 1), 0.0)
    )
    joined_df = lookup_join(
        lookup_join(scoring_df.withColumns(inputs), group_means_df, "group_level"),
        effects_df,
        "level",
    )
    return joined_df.select(
        *scoring_df.columns,
        (F.coalesce("group_mean", F.lit(mean)) + F.zeroifnull("effect")).alias(
            output_col
        ),
    )


def _level(value: Column) -> Column:
    """Encode a categorical value as a non-null join key."""
    return F.concat_ws("=", F.lit(""), value.cast("string"))


def _weighted_mean(column: str) -> Column:
    return F.sum(F.col("rows") * F.col(column)) / F.sum("rows")


def _aggregate_training_data(
    training_df: DataFrame, inputs: Mapping[str, Column], label_col: str
) -> tuple[DataFrame, float, float, int]:
    """Return ``rows`` and mean ``label`` per input combination, plus the label's overall mean, variance and count."""
    label = F.col(label_col).cast("double")
    grouped_df, stats = checkpointed_with(
        training_df.filter(F.isnotnull(label_col))
        .groupBy(*(expr.alias(column) for column, expr in inputs.items()))
        .agg(
            F.count("*").alias("rows"),
            F.avg(label).alias("label"),
            F.avg(label * label).alias("square"),
        ),
        rows=F.zeroifnull(F.sum("rows")),
        mean=F.zeroifnull(_weighted_mean("label")),
        square=F.zeroifnull(_weighted_mean("square")),
    )
    return (
        grouped_df,
        stats["mean"],
        stats["square"] - stats["mean"] ** 2,
        stats["rows"],
    )


def _estimate_shrunk_effects(
    residuals_df: DataFrame, variance: float, leading: str | None = None
) -> DataFrame:
    """Estimate each level's ``effect`` as its mean residual (``excess``) with empirical Bayes shrinkage.

    The ``of`` column identifies the feature. The more a feature's levels differ beyond what the
    label variance explains, the less they are shrunk.
    """
    levels_df = residuals_df.groupBy("of", "level").agg(
        F.sum("rows").alias("size"), _weighted_mean("excess").alias("mean")
    )
    levels_df = checkpoint_eagerly(levels_df)
    sum_squares_expr = F.sum(F.col("size") * F.col("mean") ** 2)
    prior = F.lit(float("inf"))
    for feature, level_count, row_count, sum_squares in (
        levels_df.groupBy("of")
        .agg(F.count("*"), F.sum("size"), sum_squares_expr)
        .collect()
    ):
        excess_variation = sum_squares - variance * (
            level_count + STANDARD_ERRORS * (2 * level_count) ** 0.5
        )
        prior_rows = (
            variance * row_count / excess_variation
            if excess_variation > 0
            else float("inf")
        )
        clamped_prior = max(
            1.0, min(prior_rows, PRIOR_ROWS) if feature == leading else prior_rows
        )
        prior = F.when(F.col("of") == feature, float(clamped_prior)).otherwise(prior)
    return levels_df.select(
        "of",
        "level",
        (F.col("mean") * F.col("size") / (F.col("size") + prior)).alias("effect"),
    )
