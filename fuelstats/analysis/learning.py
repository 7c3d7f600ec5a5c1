"""Machine learning on ratings: clustering, highway MPG regression and class imputation."""

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    nullif,
    posexplode,
    struct,
    to_json,
    when,
)

from fuelstats.analysis.model_years import MEDIAN_NAMES, compute_model_year_medians
from fuelstats.functions.economy import EFFICIENCY_BANDS, efficiency_band
from fuelstats.operators.joins import join_lookup, union_by_name
from fuelstats.operators.kmeans import refine_clusters, standardize_columns
from fuelstats.operators.tally import WEIGHT, count_where, count_by
from fuelstats.schema import MODEL, MODEL_YEAR, VALID_RANGES
from fuelstats.workspace import checkpoint

# Configurations whose ID is divisible by this value are held out for evaluation.
HOLDOUT_DIVISOR = 5

_CLUSTER_FEATURES = ("displ", "cty", "hwy")

# Regression features. Categorical features are hashed, so their cardinality can be unbounded.
_NUMERIC_FEATURES = ("displ", "log_displ", "year", "cyl")
_CATEGORICAL_FEATURES = ("trans", "drv", "fl", "class")
_CATEGORY_BUCKETS = 256


def cluster_by_efficiency(vehicles: DataFrame) -> DataFrame:
    """Assign each model-year to one of four k-means segments, numbered by ascending highway MPG.

    K-means is initialized from the fixed efficiency bands, so the segments fit at least as well.
    """
    model_years = checkpoint(
        compute_model_year_medians(vehicles, [*_CLUSTER_FEATURES, "combined_mpg"])
    )
    scaled_cols = standardize_columns(
        model_years, [MEDIAN_NAMES[name] for name in _CLUSTER_FEATURES]
    )
    points = model_years.withColumns(
        dict(zip(_CLUSTER_FEATURES, scaled_cols, strict=True))
    )
    band = efficiency_band(col("median_combined_mpg"))
    cluster = refine_clusters(points, _CLUSTER_FEATURES, band, k=len(EFFICIENCY_BANDS))
    clustered = points.withColumn("cluster", cluster)
    means = clustered.groupBy("cluster").avg("median_highway_mpg").collect()
    sorted_ids = [
        cluster_id
        for _, cluster_id in sorted((mpg, cluster_id) for cluster_id, mpg in means)
    ]
    segment = array_position(lit(sorted_ids).cast("array<int>"), col("cluster"))
    return clustered.select(*MODEL_YEAR, segment.cast("int").alias("segment"))


def is_held_out() -> Column:
    """Return a predicate that is true for configurations in the holdout set."""
    return col("config_id") % HOLDOUT_DIVISOR == 0


def predict_highway_mpg(training: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``predicted_hwy`` to ``targets`` using only their vehicle specifications.

    Fits a ridge regression of log MPG on engine, year and categorical features. Each vehicle
    model's mean training residual is added as an offset, shrunk toward 0 when it has few ratings.
    Unseen models get no offset. The result is empty if ``training`` is empty.
    """
    training = _with_features(training).withColumn("y", log("hwy"))
    specifications = checkpoint(
        count_by(
            training, [*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES], avg("y").alias("y")
        )
    )
    if specifications.isEmpty():
        return targets.withColumn("predicted_hwy", lit(None).cast("double")).filter(
            lit(False)
        )
    regression = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(_CATEGORICAL_FEATURES),
                outputCol="codes",
                numFeatures=_CATEGORY_BUCKETS,
            ),
            VectorAssembler(
                inputCols=[*_NUMERIC_FEATURES, "codes"], outputCol="features"
            ),
            LinearRegression(
                labelCol="y", weightCol=WEIGHT, predictionCol="fit", regParam=1e-4
            ),
        ]
    ).fit(specifications)

    # Target rows have no residual, but are included in the per-key row counts used by the join.
    residuals = regression.transform(training).selectExpr(*MODEL, "y - fit AS residual")
    model_key = struct(*MODEL).alias("model_key")
    offsets = count_by(
        union_by_name([residuals, targets.select(*MODEL)]),
        [model_key],
        (F.sum("residual") / (count("residual") + 1)).alias("offset"),
    )
    base_predictions = regression.transform(_with_features(targets)).select(
        "*", model_key
    )
    min_hwy, max_hwy = VALID_RANGES["hwy"]
    estimate = exp(col("fit") + coalesce("offset", lit(0.0)))
    return join_lookup(base_predictions, offsets, ["model_key"], WEIGHT).select(
        *targets.columns,
        least(greatest(estimate, lit(min_hwy)), lit(max_hwy)).alias("predicted_hwy"),
    )


def predict_class(
    training: DataFrame, targets: DataFrame, id_cols: Sequence[str] = ("config_id",)
) -> DataFrame:
    """Return ``id_cols`` and a ``predicted_class`` for each target, ignoring its existing class.

    Predicts the most frequent class in the most specific neighborhood that has training rows. The
    fallback order is: same model; similar drivetrain, engine and MPG; similar city MPG; all rows.
    Ties are broken by class name. The result is empty if ``training`` is empty.
    """
    join_keys = ["level", "place"]
    neighborhoods = posexplode(_neighbourhood_keys()).alias(*join_keys)
    exploded_targets = targets.select(*id_cols, neighborhoods)

    # Target rows do not vote, but provide the per-key row counts used by the join.
    combined = union_by_name(
        [training.select("class", neighborhoods), exploded_targets.select(*join_keys)]
    )
    class_counts = count_by(combined, [*join_keys, "class"])
    is_labeled = col("class").isNotNull()
    most_frequent_class = F.min(when(is_labeled, struct(-col(WEIGHT), "class")))[
        "class"
    ]
    class_lookup = (
        class_counts.groupBy(*join_keys)
        .agg(
            most_frequent_class.alias("winner"),
            count_where(~is_labeled).alias("askers"),
        )
        .filter(col("askers") > 0)
    )
    return (
        join_lookup(exploded_targets, class_lookup, join_keys, weight="askers")
        .dropna(subset="winner")
        .groupBy(*id_cols)
        .agg(min_by("winner", "level").alias("predicted_class"))
    )


def score_highway_prediction(vehicles: DataFrame) -> DataFrame:
    """Return the actual and predicted highway MPG for each held-out configuration."""
    predictions = predict_highway_mpg(
        vehicles.filter(~is_held_out()), vehicles.filter(is_held_out())
    )
    return predictions.select("config_id", "hwy", "predicted_hwy")


def impute_classes(vehicles: DataFrame) -> DataFrame:
    """Predict the class of unlabeled ratings and of held-out ratings with a ``known_class``."""
    ratings = vehicles.withColumn("known_class", nullif("class", lit("")))
    is_training = col("known_class").isNotNull() & ~is_held_out()
    return predict_class(
        ratings.filter(is_training),
        ratings.filter(~is_training),
        ["config_id", "known_class"],
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("log_displ", log("displ"))


def _neighbourhood_keys() -> Column:
    """Build an array of a rating's neighborhood keys, from most specific to the global fallback."""

    def to_log_bucket(value: Column, base: float) -> Column:
        return floor(log(value) / math.log(base))

    displ_bucket = to_log_bucket(col("displ"), 1.25)
    city_bucket = to_log_bucket(col("cty"), 1.15)
    mpg_ratio_bucket = to_log_bucket(col("hwy") / col("cty"), 1.07)
    has_model_key = concat(*MODEL).isNotNull()
    similarity_key = to_json(struct("drv", displ_bucket, city_bucket, mpg_ratio_bucket))
    return array(
        when(has_model_key, to_json(struct(*MODEL))).otherwise(similarity_key),
        similarity_key,
        city_bucket.cast("string"),
        lit("all"),
    )
