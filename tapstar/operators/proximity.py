"""Exact 2D radius searches over points with columns ``id``, ``x`` and ``y``.

Points with identical coordinates are merged into one site, which is only compared with sites in
neighbouring grid cells. Dense cells are never joined pairwise. A dense cell is resolved as a whole if
its bounding box is entirely inside or outside the radius; otherwise it is split into 16 child boxes
and the search is repeated on those.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapstar.operators.components import with_connected_component
from tapstar.operators.frames import union_all
from tapstar.operators.joins import lookup
from tapstar.session import checkpoint

MAX_BOX_SIZE = 64

_SPLITS_PER_AXIS = 4


def find_nearest_within_radius(
    origins: DataFrame,
    targets: DataFrame,
    radius: float,
    max_box_size: int = MAX_BOX_SIZE,
) -> DataFrame:
    """Return each origin's count of targets in ``radius`` (``n_within``), the ``nearest`` one and its ``distance``.

    Ties are broken by the smallest id. Both inputs are read more than once.
    """
    location_window = Window.partitionBy("x", "y")

    def filter_unresolved(boxes: DataFrame) -> DataFrame:
        may_contain_nearest = F.col("near") <= F.min("far").over(location_window)
        return boxes.withColumn(
            "open", (F.col("far") > radius) | may_contain_nearest
        ).where("open")

    # Slightly larger than the radius, so that rounding cannot put a target two cells away.
    cell_size = radius * 1.001
    probes = _explode_to_neighbor_cells(
        origins.select("x", "y").distinct(), radius, cell_size
    )
    matches, sites = _find_boxes_in_range(
        probes,
        _aggregate_sites(targets, cell_size),
        radius,
        filter_unresolved,
        max_box_size,
    )
    nearest_by_location = (
        matches.withColumns(
            {
                "n_within": F.sum("weight").over(location_window),
                "least": F.min("distance").over(location_window),
            }
        )
        .where(F.col("distance") == F.col("least"))
        # Join only the closest boxes back to their sites to get the nearest site's id.
        .join(sites, "box")
        .where(_site_distance() == F.col("distance"))
        .groupBy(_coordinate_key("x", "y").alias("spot"))
        .agg(
            F.min("site").alias("nearest"),
            F.min("distance").alias("distance"),
            F.min("n_within").alias("n_within"),
        )
    )
    keyed_origins = origins.select("id", _coordinate_key("x", "y").alias("spot"))
    return (
        lookup(keyed_origins, "spot", nearest_by_location, "spot")
        .drop("spot")
        .fillna(0, "n_within")
    )


def with_proximity_cluster(
    points: DataFrame, radius: float, max_box_size: int = MAX_BOX_SIZE
) -> DataFrame:
    """Add a ``component`` column shared by points connected through hops of at most ``radius``.

    Cells are small enough that all points in a cell are connected. The graph therefore uses cells as
    nodes, and one pair of points in range is enough to link two cells. ``points`` is read more than once.
    """
    cell_size = radius / 1.5
    source_cell = _coordinate_key(_cell("x", cell_size), _cell("y", cell_size))
    target_cell = F.col("cell")

    def filter_unresolved(boxes: DataFrame) -> DataFrame:
        edges = boxes.withColumn("link", F.concat_ws(">", source_cell, target_cell))
        return lookup(
            edges,
            "link",
            edges.where(F.col("far") <= radius).select("link").distinct(),
            "link",
            "anti",
        )

    probes = _explode_to_neighbor_cells(
        points.select("x", "y").distinct(), radius, cell_size
    ).where(source_cell < target_cell)
    matches, _ = _find_boxes_in_range(
        probes,
        _aggregate_sites(points, cell_size),
        radius,
        filter_unresolved,
        max_box_size,
    )
    return with_connected_component(
        points.withColumn("_cell", source_cell),
        "_cell",
        matches.select(source_cell, target_cell),
    ).drop("_cell")


def _find_boxes_in_range(
    probes: DataFrame,
    sites: DataFrame,
    radius: float,
    filter_unresolved: Callable[[DataFrame], DataFrame],
    max_box_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the boxes with sites within ``radius`` of each probe, and the sites of the leaf boxes.

    A leaf box (at most ``max_box_size`` sites) is returned with the ``distance`` to its closest site.
    A dense box is returned only if it is entirely in range. ``weight`` counts each site exactly once,
    through either kind of box. ``filter_unresolved`` selects the boxes that need splitting, given
    the minimum (``near``) and maximum (``far``) distance to them.
    """
    matches, leaf_sites = [], []
    n_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        dense_boxes = checkpoint(
            sites.groupBy("box")
            .agg(
                F.count("*").alias("n_sites"),
                F.sum("weight").alias("box_weight"),
                *(F.min(f"site_{axis}").alias(f"low_{axis}") for axis in "xy"),
                *(F.max(f"site_{axis}").alias(f"high_{axis}") for axis in "xy"),
            )
            .where(F.col("n_sites") > max_box_size)
        )
        is_last_level = dense_boxes.isEmpty()
        leaf_sites.append(
            sites if is_last_level else lookup(sites, "box", dense_boxes, "box", "anti")
        )
        matches.append(
            probes.join(leaf_sites[-1], "box")
            .withColumns(
                {
                    "distance": _site_distance(),
                    "weight": F.when(~F.col("counted"), F.col("weight")),
                }
            )
            .where(F.col("distance") <= radius)
            .groupBy("x", "y", "cell", "box")
            .agg(F.sum("weight").alias("weight"), F.min("distance").alias("distance"))
        )
        if is_last_level:
            return union_all(matches), union_all(leaf_sites)

        boxes = lookup(probes, "box", dense_boxes, "box", "inner").withColumns(
            _box_distances()
        )
        boxes = checkpoint(boxes.where(F.col("near") <= radius))
        is_contained = F.col("far") <= radius
        contained_boxes = boxes.where(is_contained & ~F.col("counted"))
        matches.append(
            contained_boxes.select(
                "x", "y", "cell", F.col("box_weight").alias("weight")
            )
        )

        all_child_indices = F.explode(
            F.sequence(F.lit(0), F.lit(_SPLITS_PER_AXIS**2 - 1))
        )
        child_index = _axis_split_index("x") * _SPLITS_PER_AXIS + _axis_split_index("y")
        # These rows are small but compute-heavy, so use a fixed partition count rather than a size-based one.
        boxes_to_split = filter_unresolved(boxes).repartition(
            n_partitions, "x", "y", "box"
        )
        probes = _assign_child_box(
            boxes_to_split.withColumn("counted", is_contained), all_child_indices
        ).select(probes.columns)
        sites = checkpoint(
            _assign_child_box(
                lookup(sites, "box", dense_boxes, "box", "inner"), child_index
            ).select(sites.columns)
        )


def _aggregate_sites(points: DataFrame, cell_size: float) -> DataFrame:
    """Return one row per distinct location, with its point count, its smallest id and its grid cell as ``box``."""
    grouped_points = points.groupBy(
        F.col("x").alias("site_x"), F.col("y").alias("site_y")
    )
    cell = _coordinate_key(_cell("site_x", cell_size), _cell("site_y", cell_size))
    return grouped_points.agg(
        F.count("*").alias("weight"), F.min("id").alias("site")
    ).withColumn("box", cell)


def _explode_to_neighbor_cells(
    locations: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Explode each location to one row per grid cell that may be within ``radius``."""
    max_offset = math.floor(radius / cell_size) + 1
    for axis in "xy":
        neighbor_cells = F.array(
            *(
                _cell(axis, cell_size) + offset
                for offset in range(-max_offset, max_offset + 1)
            )
        )
        locations = locations.withColumn(
            f"cell_{axis}", F.explode(F.array_distinct(neighbor_cells))
        )
    cell = _coordinate_key("cell_x", "cell_y")
    return locations.select(
        "x", "y", cell.alias("cell"), cell.alias("box"), F.lit(False).alias("counted")
    )


def _cell(coordinate_col: str, cell_size: float) -> Column:
    """Return the grid cell index, kept as a double so that outlier coordinates cannot overflow it."""
    return F.rint(F.col(coordinate_col) / cell_size)


def _coordinate_key(x: Column | str, y: Column | str) -> Column:
    """Encode a pair of doubles as a string key. Adding zero normalises -0.0 to 0.0."""
    return F.concat_ws(
        ":", *(F.try_add(value, F.lit(0.0)).cast("string") for value in (x, y))
    )


def _euclidean_norm(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def _site_distance() -> Column:
    return _euclidean_norm(F.col("x") - F.col("site_x"), F.col("y") - F.col("site_y"))


def _box_distances() -> dict[str, Column]:
    axis_gaps = [
        (F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"))
        for axis in "xy"
    ]
    return {
        "near": _euclidean_norm(
            *(F.greatest(below, above, F.lit(0.0)) for below, above in axis_gaps)
        ),
        "far": _euclidean_norm(*(F.least(below, above) for below, above in axis_gaps)),
    }


def _axis_split_index(axis: str) -> Column:
    """Return a site's child box index along one axis. Distinct minimum and maximum values always get different ones."""
    low = F.col(f"low_{axis}")
    high = F.col(f"high_{axis}")
    return F.least(
        F.floor(
            F.try_divide(F.col(f"site_{axis}") - low, high - low) * _SPLITS_PER_AXIS
        ),
        F.lit(_SPLITS_PER_AXIS - 1),
    )


def _assign_child_box(df: DataFrame, child_index: Column) -> DataFrame:
    return df.withColumn("part", child_index).withColumn(
        "box", F.concat_ws("/", "box", F.col("part").cast("string"))
    )
