"""Segments of current staff by engagement, satisfaction and attendance, found by k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterworks.operators.cleaning import COUNT_COLUMNS, SCORE_COLUMNS
from rosterworks.sources.scratch import materialize

SEGMENT_FEATURES = (*SCORE_COLUMNS, *COUNT_COLUMNS)

# The fit ends once no centre moves further than this, in standard deviations. Reaching the limit
# is an error.
TOLERANCE = 0.005
MAX_PASSES = 1_000

_PROFILES_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8
_MAX_STARTS = 10


def segment_employees(employees: DataFrame, segments: int = 5) -> DataFrame:
    """Give each current employee's ``empid``, features and ``segment``, numbered from 1.

    People with equal features are clustered as one weighted profile. The profiles are laid out by
    their values alone, so neither row order nor cluster size changes the groups.
    """
    staff = materialize(
        employees.filter("NOT attrition_flag").select("empid", *SEGMENT_FEATURES)
    )
    profiles = materialize(
        staff.groupBy(*SEGMENT_FEATURES).agg(F.count("*").alias("weight"))
    )
    count = profiles.count()
    if count < 2:
        return staff.withColumn("segment", F.lit(1))

    features = _standardize_features(staff).alias("features")
    partitions = max(_MIN_PARTITIONS, count // _PROFILES_PER_PARTITION)
    points = (
        profiles.repartition(partitions, *SEGMENT_FEATURES)
        .sortWithinPartitions(*SEGMENT_FEATURES)
        .select(features, "weight")
    )
    model = _fit_kmeans(points, min(segments, count))
    assigned = model.transform(staff.select("*", features))
    return assigned.select(*staff.columns, (F.col("prediction") + 1).alias("segment"))


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Each segment's size and mean features."""
    means = [F.avg(name).cast("double").alias(name) for name in SEGMENT_FEATURES]
    return segmented.groupBy("segment").agg(F.count("*").alias("employees"), *means)


def _standardize_features(staff: DataFrame) -> Column:
    """The features as a vector with mean 0 and standard deviation 1; a constant one is 0."""
    moments = staff.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in SEGMENT_FEATURES]
    )
    scaled = []
    for name, moment in zip(SEGMENT_FEATURES, moments.first()):
        # Rounding hides the last digits, which depend on the order of summing.
        mean, deviation = (float(f"{value:.9g}") for value in moment)
        scaled.append(
            (F.col(name).cast("double") - mean) * (1 / deviation if deviation else 0.0)
        )
    return array_to_vector(F.array(*scaled))


def _fit_kmeans(points: DataFrame, clusters: int) -> KMeansModel:
    """Fit k-means, starting over in the rare case that a cluster ends up empty."""
    for start in range(_MAX_STARTS):
        model = KMeans(
            k=clusters,
            weightCol="weight",
            seed=start,
            initMode="random" if start else "k-means||",
            maxIter=MAX_PASSES,
            tol=TOLERANCE,
        ).fit(points)
        if model.summary.numIter >= MAX_PASSES:
            raise RuntimeError(f"k-means did not converge in {MAX_PASSES} passes")
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(f"k-means left a segment empty in each of {_MAX_STARTS} starts")
