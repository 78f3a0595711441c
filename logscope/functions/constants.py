"""Build literal columns from small Python collections."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def array_literal(values: Sequence, array_type: DataType | str) -> Column:
    """Build an array literal, possibly nested, without the per-element JVM calls of F.lit."""
    return F.from_json(F.lit(json.dumps(values, default=str)), array_type)


def struct_array_literal(rows: Iterable[Sequence], schema: StructType | str) -> Column:
    """Build an array literal with one struct per row."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return array_literal(records, ArrayType(struct_type))
