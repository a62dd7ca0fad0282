"""Spatial grid that divides the city into zones."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_ZONES = 2**31


@dataclass(frozen=True)
class Grid:
    """A bounding box split into equal cells, numbered row-major from the north-west corner."""

    min_lng: float
    max_lng: float
    min_lat: float
    max_lat: float
    num_cols: int
    num_rows: int

    def __post_init__(self) -> None:
        if not (self.min_lng < self.max_lng and self.min_lat < self.max_lat):
            raise ValueError("both sides of the box must be positive")
        if min(self.num_cols, self.num_rows) <= 0 or self.zone_count > _MAX_ZONES:
            raise ValueError(f"the grid must have from 1 to {_MAX_ZONES} cells")

    @property
    def zone_count(self) -> int:
        """The number of cells."""
        return self.num_cols * self.num_rows


# The service area: Manhattan and its surroundings, in 20 by 20 zones.
CITY_GRID = Grid(
    min_lng=-74.05,
    max_lng=-73.87,
    min_lat=40.68,
    max_lat=40.89,
    num_cols=20,
    num_rows=20,
)


def grid_zone(
    longitude: str = "longitude", latitude: str = "latitude", grid: Grid = CITY_GRID
) -> Column:
    """Return a point's zone, or null if a coordinate is out of bounds, null or NaN.

    The west and north bounds are inclusive; the east and south bounds are exclusive.
    """
    x_fraction = (F.col(longitude) - grid.min_lng) / (grid.max_lng - grid.min_lng)
    y_fraction = (grid.max_lat - F.col(latitude)) / (grid.max_lat - grid.min_lat)
    in_bounds = (F.least(x_fraction, y_fraction) >= 0) & (
        F.greatest(x_fraction, y_fraction) < 1
    )
    cell = F.floor(y_fraction * grid.num_rows) * grid.num_cols + F.floor(
        x_fraction * grid.num_cols
    )
    return F.when(in_bounds, cell).cast("int")


def zone_row(zone: Column, grid: Grid = CITY_GRID) -> Column:
    """Return the zone's row index, counted from the north."""
    return F.floor(zone / grid.num_cols).cast("int")


def zone_column(zone: Column, grid: Grid = CITY_GRID) -> Column:
    """Return the zone's column index, counted from the west."""
    return zone % grid.num_cols


def neighbour_zone(
    zone: Column, row_offset: int, col_offset: int, grid: Grid = CITY_GRID
) -> Column:
    """Return the zone ``row_offset`` rows south and ``col_offset`` columns east; null if off-grid."""
    row_in_bounds = zone_row(zone, grid).between(
        -row_offset, grid.num_rows - 1 - row_offset
    )
    col_in_bounds = zone_column(zone, grid).between(
        -col_offset, grid.num_cols - 1 - col_offset
    )
    return F.when(
        row_in_bounds & col_in_bounds, zone + (row_offset * grid.num_cols + col_offset)
    )


def neighbourhood_zones(zone: Column, grid: Grid = CITY_GRID) -> Column:
    """Return an array of the zone and its eight neighbours, with nulls for those off the grid."""
    offsets = (-1, 0, 1)
    return F.array(
        *(neighbour_zone(zone, dy, dx, grid) for dy in offsets for dx in offsets)
    )
