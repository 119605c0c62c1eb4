"""Cluster provinces into climate zones by their daily temperature profile."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOURS_PER_DAY
from skyledger.plans import series
from skyledger.rules import VALID_TEMPERATURE_RANGE
from skyledger.session import materialize
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse


def zone_profiles(warehouse: Warehouse) -> Table:
    """Return the table of each zone's province count and mean temperature by hour of day."""
    schema = {"zone": "int", "provinces": "bigint", "mean_profile": "array<double>"}
    return warehouse.table("zone_profiles", schema)


def cluster_provinces(warehouse: Warehouse, num_zones: int = 6) -> DataFrame:
    """Return each province's k-means zone (numbered coldest first) and distance to its centroid."""
    hours_df = series.current_hours(warehouse.facts.read(), warehouse.input("date_dim"))
    means_df = (
        hours_df.where(f"temperature {VALID_TEMPERATURE_RANGE}")
        .groupBy("province_id", F.expr(f"pmod(hour, {HOURS_PER_DAY}) AS hour"))
        .agg(F.expr("avg(temperature) AS temperature"))
    )
    clustered_df = _with_zone(
        materialize(series.day_profiles(means_df, "province_id")), num_zones
    )

    averages = ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS_PER_DAY))
    table = zone_profiles(warehouse)
    table.replace(
        clustered_df.groupBy("zone").agg(
            F.expr("count(*) AS provinces"),
            F.expr(f"array({averages}) AS mean_profile"),
        )
    )
    squared_diffs = (
        "zip_with(profile, mean_profile, (own, mean) -> power(own - mean, 2))"
    )
    # Safe to broadcast: the table has at most `num_zones` rows.
    return clustered_df.join(F.broadcast(table.read()), "zone").selectExpr(
        "province_id",
        f"{_array_sum_expr('profile')} / {HOURS_PER_DAY} AS mean_temperature",
        "zone",
        f"sqrt({_array_sum_expr(squared_diffs)}) AS distance",
    )


def _with_zone(df: DataFrame, num_zones: int) -> DataFrame:
    distinct_profiles = [
        row.profile for row in df.select("profile").distinct().take(num_zones + 1)
    ]
    if len(distinct_profiles) <= num_zones:
        # No clustering needed: each distinct profile gets its own zone.
        coldest_first = F.lit(sorted(distinct_profiles, key=sum)).cast(
            "array<array<double>>"
        )
        position = F.array_position(coldest_first, F.col("profile"))
        return df.withColumn("zone", (position - 1).cast("int"))
    features_df = df.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=num_zones, seed=0, predictionCol="cluster").fit(features_df)
    ranks = np.argsort(
        np.argsort([centroid.mean() for centroid in model.clusterCenters()])
    )
    return model.transform(features_df).withColumn(
        "zone", F.get(F.lit(ranks.tolist()), "cluster")
    )


def _array_sum_expr(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0d, (total, value) -> total + value)"
