"""End-to-end job entry points for schedulers and the command line.

Each job returns a dict of named results: scalars, nested reports or DataFrames. Tables are not
collected because some have one row per request, so callers should write or paginate them.
"""

from pyspark.sql import DataFrame

type Report = dict[str, DataFrame | Report | int | float | str | None]
