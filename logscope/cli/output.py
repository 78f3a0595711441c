"""Format job results for terminal output."""

import json
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}


def render_result(
    result: object, max_rows: int, output_dir: str | None, name: str = "the result"
) -> object:
    """Replace each DataFrame in the result with a preview of up to max_rows rows.

    If output_dir is set, write each DataFrame as Parquet and replace it with its path instead.
    """
    if isinstance(result, dict):
        return {
            key: render_result(
                value, max_rows, output_dir and f"{output_dir}/{key}", key
            )
            for key, value in result.items()
        }
    if not isinstance(result, DataFrame):
        return result
    if output_dir:
        result.write.parquet(output_dir)
        return output_dir
    json_rows = (
        result.limit(max_rows + 1)
        .select(F.to_json(F.struct("*"), JSON_OPTIONS))
        .collect()
    )
    if len(json_rows) > max_rows:
        print(
            f"logscope: {name} has more than {max_rows} rows; --output writes all",
            file=sys.stderr,
        )
    return [json.loads(text) for (text,) in json_rows[:max_rows]]
