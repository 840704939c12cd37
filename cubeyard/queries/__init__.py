"""Built-in queries. Each takes a SparkSession and the directory containing the input tables.

Queries that publish tables also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory has equivalent DuckDB queries to validate results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cubeyard.queries import analysis, cubes, descriptions, replies, slices, streams
