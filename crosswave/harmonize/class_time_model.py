"""Random forest that predicts math class minutes from a banded response and student background features."""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.functions.numbers import seeded_hash, to_single_precision, uniform
from crosswave.harmonize import class_time, grade
from crosswave.operators.joins import join_null_safe
from crosswave.operators.quantiles import draw_quantiles
from crosswave.operators.reshape import unpivot_rows
from crosswave.runtime import broadcast_if_small, materialize
from crosswave.sources.deliveries import RECORD_KEY

INPUTS = (
    "economy_iso",
    "mmins",
    "math_time_answer",
    "age",
    "grade",
    "sex",
    "escs",
    "hisei",
    "progn",
)

# The cycles immediately before and after the banded cycle.
TRAINING_CYCLES = (2003, 2009)

# Pseudo-count used to shrink each pool mean towards its band mean.
POOL_SHRINKAGE = 20

# Trees split on thresholds, so a sentinel below all real values lets missing values get their own branch.
MISSING_SENTINEL = -1000.0

# The fitted trees depend on partitioning, so the partition count comes from these constants rather than config.
MIN_TRAINING_TASKS = 8
ROWS_PER_TRAINING_TASK = 200_000

FEATURES = {
    "band": "band",
    "pool_mean": "coalesce(_pool_mean, _band_mean)",
    "age": "age",
    "grade": "grade",
    "escs": "escs",
    "hisei": "hisei",
    "female": "sex = 'Female'",
    **{f"track_{track}": f"track <=> '{track}'" for track in grade.TRACK_KEYWORDS},
}


@dataclass(frozen=True)
class MinutesModel:
    """A fitted random forest (None if the training set was empty) and the means used to target-encode economies."""

    forest: RandomForestRegressionModel | None
    band_means: DataFrame
    pool_means: DataFrame

    def predict(self, students: DataFrame) -> DataFrame:
        """Add predicted `minutes`, clipped to the range of the student's `band`. Null if the band is missing."""
        if self.forest is None:
            return students.withColumn("minutes", F.lit(None).cast("double"))
        predictions = self.forest.transform(
            _with_features(students, self.band_means, self.pool_means)
        )
        clipped_minutes = F.expr(
            "IF(_band_mean IS NULL, NULL, least(greatest(prediction, _band_low), _band_high))"
        )
        return predictions.select(*students.columns, clipped_minutes.alias("minutes"))


def select_training_students(students: DataFrame) -> DataFrame:
    """Select training-cycle students whose reported minutes fall in a band, and add that `band`."""
    training_students = students.filter(F.col("cycle").isin(*TRAINING_CYCLES))
    return training_students.withColumn("band", class_time.band_from_minutes()).dropna(
        subset=["band"]
    )


def train_minutes_model(
    train_df: DataFrame, num_trees: int = 20, max_depth: int = 6, seed: int = 1
) -> MinutesModel:
    """Fit the random forest on the output of `select_training_students`.

    Economy is target-encoded as its mean minutes per band, giving one feature regardless of cardinality. Spark's
    bootstrap sampling depends on partition and row order, so rows are first repartitioned and sorted by record key.
    """
    band_means = broadcast_if_small(
        train_df.groupBy("band").agg(
            to_single_precision(F.avg("mmins")).alias("_band_mean"),
            F.min("mmins").alias("_band_low"),
            F.max("mmins").alias("_band_high"),
        )
    )
    smoothed_mean = F.expr(
        f"(sum(mmins) + {POOL_SHRINKAGE} * max(_band_mean)) / (count(*) + {POOL_SHRINKAGE})"
    )
    pools = train_df.join(band_means, "band").groupBy(*class_time.DONOR_POOL_KEYS)
    pool_means = broadcast_if_small(
        pools.agg(to_single_precision(smoothed_mean).alias("_pool_mean"))
    )

    row_count = train_df.count()
    num_partitions = max(MIN_TRAINING_TASKS, row_count // ROWS_PER_TRAINING_TASK)
    repartitioned = _with_features(train_df, band_means, pool_means).repartition(
        num_partitions, seeded_hash(seed, "tree", *RECORD_KEY)
    )
    examples = materialize(
        repartitioned.sortWithinPartitions(*RECORD_KEY).select("features", "mmins")
    )
    regressor = RandomForestRegressor(
        labelCol="mmins",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=20,
        featureSubsetStrategy="all",
        seed=seed,
    )
    return MinutesModel(
        regressor.fit(examples) if row_count else None, band_means, pool_means
    )


def predict_class_minutes(students: DataFrame, seed: int = 1) -> DataFrame:
    """Return banded-cycle students with their `band` and predicted `minutes`.

    Predictions are more accurate than random draws, but understate the variance between students.
    """
    banded = students.filter(F.col("cycle") == class_time.BANDED_CYCLE).withColumn(
        "band", class_time.band_from_answer()
    )
    return train_minutes_model(select_training_students(students), seed=seed).predict(
        banded
    )


def compare_on_holdout(
    students: DataFrame, holdout_fraction: float = 0.2, seed: int = 1
) -> DataFrame:
    """Evaluate how well each `method` recovers known minutes from their band on a random holdout set, per band.

    `rmse` favours 'forest' and 'band_mean', while comparing `sd` with `true_sd` favours the random 'draw'.
    """
    banded = select_training_students(students)
    is_holdout = uniform(seed, "holdout", "cycle", "row_id") < holdout_fraction
    train_df = banded.filter(~is_holdout)
    holdout_df = banded.filter(is_holdout)
    model = train_minutes_model(train_df, seed=seed)
    probability = uniform(seed, "class_minutes", "cycle", "row_id")
    predictions = draw_quantiles(
        model.predict(holdout_df),
        train_df,
        class_time.DONOR_POOL_KEYS,
        "mmins",
        "row_id",
        probability,
    )

    methods = {
        "forest": {"guess": "minutes"},
        "draw": {"guess": "drawn"},
        "band_mean": {"guess": "_band_mean"},
    }
    predictions_by_method = unpivot_rows(
        predictions.join(model.band_means, "band"), ["band", "mmins"], "method", methods
    )
    return (
        predictions_by_method.dropna(subset=["guess"])
        .groupBy("method", "band")
        .agg(
            F.count("*").alias("students"),
            F.expr("avg(guess - mmins) AS bias"),
            F.expr("sqrt(avg(pow(guess - mmins, 2))) AS rmse"),
            F.expr("stddev_samp(guess) AS sd"),
            F.expr("stddev_samp(mmins) AS true_sd"),
        )
    )


def _with_features(
    students: DataFrame, band_means: DataFrame, pool_means: DataFrame
) -> DataFrame:
    enriched = join_null_safe(
        grade.classify_programmes(students), pool_means, class_time.DONOR_POOL_KEYS
    )
    feature_cols = {
        f"_x_{name}": F.expr(f"coalesce(double({sql}), {MISSING_SENTINEL}D)")
        for name, sql in FEATURES.items()
    }
    features_df = enriched.join(band_means, "band", "left").withColumns(feature_cols)
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(features_df)
