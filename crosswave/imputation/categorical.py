"""Impute a categorical column by sampling from a logit model fitted per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswave.estimation.logit import fit_logit, standardize_predictors
from crosswave.functions.numbers import uniform
from crosswave.imputation.matching import IMPUTATION_SEED
from crosswave.operators.joins import join_null_safe
from crosswave.runtime import broadcast_if_small

# A small L2 penalty on the slopes keeps the coefficients finite under perfect separation.
RIDGE = 0.05

# The tolerance is well below the fit's standard error; a tighter one would not noticeably affect the samples.
TOLERANCE = 1e-3

MODEL_COLUMNS = ("classes", "centres", "scales", "coefficients")


def impute_categorical(
    df: DataFrame,
    by: Sequence[str],
    key: Sequence[str],
    target: str,
    predictors: Sequence[str],
    *,
    levels: Sequence[str] | None = None,
    seed: int = IMPUTATION_SEED,
) -> DataFrame:
    """Impute a boolean or categorical column by sampling its group's observed values by predicted probability.

    Uses logistic regression for two classes, multinomial regression for more, and a proportional odds model
    when ascending `levels` are given. Every distinct label is a class, regardless of cardinality, and missing
    predictors default to the group mean. Only model fitting shuffles; sampling uses row-level expressions.
    """
    models = broadcast_if_small(
        fit_logit(
            df,
            by,
            key,
            target,
            predictors,
            levels=levels,
            ridge=RIDGE,
            tolerance=TOLERANCE,
        )
    )
    features = [F.expr(sql) for sql in standardize_predictors(predictors)]
    sampler = _sample_ordinal if levels else _sample_multinomial
    sampled = F.when(F.size("classes") == 1, F.get("classes", 0)).when(
        F.col("coefficients").isNotNull(), sampler(features, seed, target, key)
    )
    return (
        join_null_safe(df, models, by)
        .withColumn(target, F.coalesce(target, sampled))
        .drop(*MODEL_COLUMNS)
    )


def _linear_predictor(features: Sequence[Column], offset: Column) -> Column:
    return sum(
        (
            feature * F.get("coefficients", offset + index)
            for index, feature in enumerate(features)
        ),
        F.lit(0.0),
    )


def _sample_multinomial(
    features: Sequence[Column], seed: int, target: str, key: Sequence[str]
) -> Column:
    """Sample a class by predicted probability using the Gumbel-max trick: the argmax of log odds plus Gumbel noise."""
    terms = [F.lit(1.0), *features]

    def compute_utility(label: Column, index: Column) -> Column:
        log_odds = F.when(index == 0, 0.0).otherwise(
            _linear_predictor(terms, (index - 1) * len(terms))
        )
        noise = -F.log(-F.log(uniform(seed, f"class:{target}", *key, index)))
        return F.struct((log_odds + noise).alias("utility"), label.alias("label"))

    return F.array_max(F.transform("classes", compute_utility))["label"]


def _sample_ordinal(
    features: Sequence[Column], seed: int, target: str, key: Sequence[str]
) -> Column:
    """Sample the ordinal class whose cutpoints enclose the linear predictor plus logistic noise."""
    num_cutpoints = F.size("classes") - 1
    uniform_draw = uniform(seed, f"class:{target}", *key)
    latent = _linear_predictor(features, num_cutpoints) + F.log(
        uniform_draw / (1 - uniform_draw)
    )
    return F.get(
        "classes",
        F.size(
            F.filter(
                F.slice("coefficients", 1, num_cutpoints), lambda cut: cut < latent
            )
        ),
    )
