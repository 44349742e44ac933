"""Small models trained with Spark MLlib and applied as plain column expressions.

Fitted parameters are rounded to a few decimals. This removes floating-point noise caused by task-dependent
summation order, so the same input produces the same predictions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.counts import zero_if_null, total
from cdcflow.operators.joins import join_on
from cdcflow.session import cached, materialize

_FOLDS = 5
_DECIMALS = 4
_SEEDS = (1, 2, 3)


def _with_target_encoding(
    examples: DataFrame,
    train_df: DataFrame,
    name: str,
    keys: Sequence[str],
    prior: float,
    smoothing: float,
) -> DataFrame:
    """Add a target encoding: the key's mean training label minus ``prior``, shrunk towards 0 for rare keys.

    Training rows are encoded out of fold to prevent target leakage.
    """

    def encode_out_of_fold(fold: int) -> Column:
        is_other_fold = F.col("fold") != fold
        row_count = F.count_if(is_other_fold)
        return (total(F.when(is_other_fold, F.col("label"))) - prior * row_count) / (
            row_count + smoothing
        )

    encodings = train_df.groupBy(*keys).agg(
        F.array(*map(encode_out_of_fold, range(_FOLDS + 1))).alias(name)
    )
    return join_on(examples, encodings, keys, "left").withColumn(
        name, zero_if_null(F.get(name, F.col("fold")))
    )


def predict_labels(
    examples: DataFrame,
    id_cols: Sequence[str],
    numeric_features: Sequence[str],
    categorical_features: Mapping[str, tuple[Sequence[str], float]],
) -> DataFrame:
    """Fit a model for ``label`` on the ``is_training`` rows and return the other rows with a ``probability``.

    The model is a logistic regression on ``numeric_features`` and target-encoded ``categorical_features``.
    Each categorical feature maps to its key columns and a smoothing factor: the row count at which a key's
    label rate and the prior have equal weight. Labels of the returned rows are not used.
    """
    fold = (
        F.when(F.col("is_training"), F.pmod(F.xxhash64(*id_cols), F.lit(_FOLDS)))
        .otherwise(_FOLDS)
        .cast("int")
    )
    examples = materialize(examples.withColumn("fold", fold))
    train_df = examples.where("is_training")
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).collect()[0]
    prior = (positive_count + 1) / (row_count + 2)
    if positive_count in (0, row_count):
        return examples.where(~F.col("is_training")).withColumn(
            "probability", F.lit(prior)
        )

    features_df = examples
    for name, (keys, smoothing) in categorical_features.items():
        features_df = _with_target_encoding(
            features_df, train_df, name, keys, prior, smoothing
        )
    features_df = materialize(features_df)
    features = [*numeric_features, *categorical_features]
    vectors = features_df.where("is_training").select(
        "label",
        array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-6).fit(vectors)

    terms = [
        F.col(name) * round(float(weight), _DECIMALS)
        for name, weight in zip(features, model.coefficients, strict=True)
    ]
    log_odds = sum(terms, F.lit(round(model.intercept, _DECIMALS)))
    return features_df.where(~F.col("is_training")).withColumn(
        "probability", 1 / (1 + F.exp(-log_odds))
    )


def standardize(df: DataFrame, features: Mapping[str, Column]) -> dict[str, Column]:
    """Return expressions that scale each feature to zero mean and unit variance over ``df``, or 0 if constant."""
    stats = df.agg(
        *[
            F.struct(F.avg(value), F.stddev_pop(value), F.min(value) < F.max(value))
            for value in features.values()
        ]
    ).collect()[0]
    return {
        name: (
            (value - float(f"{mean:.9g}")) / float(f"{stddev:.9g}")
            if has_variance
            else F.lit(0.0)
        )
        for (name, value), (mean, stddev, has_variance) in zip(
            features.items(), stats, strict=True
        )
    }


def _squared_distances(point: Column, centres: Sequence[Sequence[float]]) -> Column:
    distances = [
        sum((point[axis] - value) ** 2 for axis, value in enumerate(centre))
        for centre in centres
    ]
    return F.array(*distances)


def _nearest_centroid(point: Column, centres: Sequence[Sequence[float]]) -> Column:
    distances = _squared_distances(point, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def assign_clusters(df: DataFrame, point: Column, k: int) -> Column:
    """Return a 0-based k-means cluster ID for the coordinate array ``point``. Equal points share a cluster.

    Uses the lowest-cost model from several seeded runs. No cluster is empty given at least ``k`` distinct points.
    """
    weighted = df.groupBy(point.alias("point")).count().sortWithinPartitions("point")
    with cached(weighted) as points:
        sample = points.limit(k + 1).collect()
        if len(sample) <= k:
            return (
                _nearest_centroid(point, sorted(row.point for row in sample))
                if sample
                else F.lit(0)
            )
        vectors = points.select(array_to_vector("point").alias("features"), "count")
        models = [
            KMeans(k=k, weightCol="count", seed=seed).fit(vectors) for seed in _SEEDS
        ]
        best_model = min(
            models, key=lambda model: float(f"{model.summary.trainingCost:.6g}")
        )
        centres = sorted(
            [round(float(value), _DECIMALS) for value in centre]
            for centre in best_model.clusterCenters()
        )

        while True:
            used_ids = sorted(
                row[0]
                for row in points.select(_nearest_centroid(F.col("point"), centres))
                .distinct()
                .collect()
            )
            if len(used_ids) == k:
                return _nearest_centroid(point, centres)
            # Reinitialize an empty cluster at the point farthest from its nearest centroid.
            centres = [centres[cluster_id] for cluster_id in used_ids]
            min_distance = F.array_min(_squared_distances(F.col("point"), centres))
            centres.append(
                points.agg(F.max(F.struct(min_distance, "point"))["point"]).collect()[
                    0
                ][0]
            )
