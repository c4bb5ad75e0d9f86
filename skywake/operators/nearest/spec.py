"""Configuration for a nearest-neighbour search."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from skywake.functions.geometry import AXES


@dataclass(frozen=True)
class Search:
    """Parameters of a search for each point's nearest neighbours from other planes.

    Attributes:
        k: Number of neighbours per point.
        group: Grouping keys shared by a point and its neighbours. Values must not be null.
        report: Neighbour columns returned after the distance, also used as tie-breakers in this
            order. Must include ``plane_id``.
        distinct_planes: Keep only the nearest point of each plane.
        max_lag_ms: Maximum ``event_ms`` difference between a point and its neighbours. If set,
            points need a boolean ``guest`` column marking halo points, which serve only as
            candidates. All other points in a group must be within this lag of each other.
    """

    k: int = 5
    group: tuple[str, ...] = ("bucket",)
    report: tuple[str, ...] = ("plane_id",)
    distinct_planes: bool = False
    max_lag_ms: int | None = None

    def __post_init__(self) -> None:
        if self.k < 1 or "plane_id" not in self.report:
            raise ValueError(f"a search needs k >= 1 and must report plane_id: {self}")

    @property
    def is_timed(self) -> bool:
        """Whether neighbours must also be close in time."""
        return self.max_lag_ms is not None

    @property
    def measured(self) -> list[str]:
        """The columns needed to select and report neighbours."""
        return list(dict.fromkeys([*AXES, *self.report, *["event_ms"] * self.is_timed]))

    @property
    def places_per_plane(self) -> int:
        """The maximum number of a point's neighbours that can come from one plane."""
        return 1 if self.distinct_planes else self.k

    def neighbours_field(self, schema: StructType) -> StructField:
        """Build the ``neighbours`` field that the search adds to the given input schema."""
        report_fields = [
            StructField(name, schema[name].dataType) for name in self.report
        ]
        neighbour_type = StructType(
            [StructField("distance", DoubleType()), *report_fields]
        )
        return StructField("neighbours", ArrayType(neighbour_type))
