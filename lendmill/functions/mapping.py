"""Small lookup tables as column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at


def map_lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in ``mapping`` by exact match; null if it is not found."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries), key) if entries else lit(None)
