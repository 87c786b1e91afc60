"""Geospatial nearest-neighbour search from points to sites."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.geo import EARTH_RADIUS_KM, cartesian_km, haversine_km
from tillworks.operators.joins import lookup_join
from tillworks.operators.rows import union_all
from tillworks.sources.scratch import checkpoint_eagerly, checkpointed_with

# Maximum number of sites, overall or in one grid cell, to search by brute force.
MAX_LISTED_SITES = 256
# Each cell is split into this many parts per axis, but not below the precision of the coordinates.
DIVISIONS = 4
MIN_EDGE_KM = 1e-9
# Prevents rounding errors from pruning a site that ties for nearest.
TOLERANCE_KM = 1e-6


def find_nearest_site(
    points_df: DataFrame, sites_df: DataFrame, max_listed: int = MAX_LISTED_SITES
) -> DataFrame:
    """Return the nearest ``site`` and its ``distance_km`` for each distinct ``point``; ties go to the smallest site.

    Both inputs need a ``position`` column. Results are null if the point has no position or no site is valid.
    """
    valid_sites_df = sites_df.select(
        "site", F.col("position").alias("site_position")
    ).dropna()
    valid_sites_df, metrics = checkpointed_with(
        valid_sites_df.distinct(), sites=F.count("*")
    )
    if metrics["sites"] <= max_listed:
        site_array = valid_sites_df.agg(
            F.collect_list(F.struct("site", "site_position"))
        ).scalar()
        routes = F.transform(
            "sites", lambda site: _build_route(site["site"], site["site_position"])
        )
        nearest_route = F.when(F.isnotnull("position"), F.array_min(routes))
        nearest_df = points_df.withColumn("sites", site_array).select(
            "point", nearest_route.alias("closest")
        )
    else:
        routes = union_all(
            [
                points_df.select("point"),
                find_candidate_routes(points_df, valid_sites_df, max(max_listed, 1)),
            ]
        )
        nearest_df = routes.groupBy("point").agg(F.min("route").alias("closest"))
    return nearest_df.select("point", "closest.site", "closest.distance_km")


def _build_route(site: Column, site_position: Column) -> Column:
    return F.struct(
        haversine_km(F.col("position"), site_position).alias("distance_km"),
        site.alias("site"),
    )


def find_candidate_routes(
    points_df: DataFrame, sites_df: DataFrame, leaf_sites: int
) -> DataFrame:
    """Return a ``route`` from each ``point`` to a few candidate sites, always including the nearest.

    Runs a branch-and-bound search over a hierarchical 3D grid. For each point, a cell is pruned if its
    bounding box is farther away than a site in another cell. Cells with at most ``leaf_sites`` sites are
    searched by brute force. This narrows down dense clusters even for points on the other side of the globe.
    """
    sites_df = checkpoint_eagerly(
        sites_df.groupBy("site_position").agg(F.min("site").alias("site"))
    )
    edge_km, route_dfs = 4 * EARTH_RADIUS_KM, []
    frontier_df = points_df.filter(F.isnotnull("position")).select(
        "point", "position", _get_grid_cell("position", edge_km)
    )
    while True:
        children_df = lookup_join(
            frontier_df, _summarise_child_cells(sites_df, edge_km), "cube", "inner"
        )
        children_df = children_df.select(
            "point", "position", F.inline("parts")
        ).withColumn(
            "reach_km",
            F.min(_distance_to_bounding_box_km("one_site", "one_site")).over(
                Window.partitionBy("point")
            ),
        )
        edge_km /= DIVISIONS
        is_leaf = ((F.col("sites") <= leaf_sites) | F.lit(edge_km < MIN_EDGE_KM)).alias(
            "is_leaf"
        )
        candidates_df = children_df.filter(
            _distance_to_bounding_box_km("low", "high")
            <= F.col("reach_km") + TOLERANCE_KM
        )
        candidates_df = checkpoint_eagerly(
            candidates_df.select("point", "position", "cube", is_leaf)
        )

        pairs_df = candidates_df.filter("is_leaf").join(
            sites_df.select("*", _get_grid_cell("site_position", edge_km)), "cube"
        )
        route_dfs.append(
            pairs_df.select(
                "point",
                _build_route(F.col("site"), F.col("site_position")).alias("route"),
            )
        )
        frontier_df = candidates_df.filter(~F.col("is_leaf"))
        if frontier_df.isEmpty():
            return union_all(route_dfs)


def _get_grid_cell(position_col: str, edge_km: float) -> Column:
    """Return the 3D grid cell containing a position, indexed from a corner of the globe's bounding box."""
    return F.array(
        *(
            F.floor((km + EARTH_RADIUS_KM) / edge_km)
            for km in cartesian_km(F.col(position_col))
        )
    ).alias("cube")


def _summarise_child_cells(sites_df: DataFrame, edge_km: float) -> DataFrame:
    """Collect each cell's non-empty children as ``parts``, with a site count, representative site and bounding box."""
    coords = cartesian_km(F.col("site_position"))
    children = sites_df.groupBy(
        _get_grid_cell("site_position", edge_km).alias("whole"),
        _get_grid_cell("site_position", edge_km / DIVISIONS),
    )
    children = children.agg(
        F.count("*").alias("sites"),
        F.min(F.array(*coords)).alias("one_site"),
        F.array(*map(F.min, coords)).alias("low"),
        F.array(*map(F.max, coords)).alias("high"),
    )
    child_array = F.collect_list(F.struct("cube", "sites", "one_site", "low", "high"))
    return children.groupBy("whole").agg(child_array).toDF("cube", "parts")


def _distance_to_bounding_box_km(min_col: str, max_col: str) -> Column:
    """Return the Euclidean distance from ``position`` to the bounding box with the given corners."""
    coords = enumerate(cartesian_km(F.col("position")))
    return F.sqrt(
        sum(
            F.greatest(F.col(min_col)[axis] - km, km - F.col(max_col)[axis], F.lit(0.0))
            ** 2
            for axis, km in coords
        )
    )
