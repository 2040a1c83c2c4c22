"""Array literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, passed to Spark as a single JSON string regardless of its size."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
