"""Build, slice, describe and search statistical cubes with Spark."""

from cubeyard.operators.building import Classification, CubeDesign, Measure
from cubeyard.operators.catalog import describe_cubes
from cubeyard.operators.slicing import slice_cube
from cubeyard.session import build_session
from cubeyard.store import Store

__all__ = [
    "Classification",
    "CubeDesign",
    "Measure",
    "Store",
    "build_session",
    "describe_cubes",
    "slice_cube",
]
