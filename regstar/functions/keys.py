"""Surrogate keys.

Dimension and fact ids are a 64-bit hash of the natural key.  That keeps them
stable across reruns and lets every table compute a foreign key without a
join or a global ``row_number`` (which would run in one task).  Hashing the
JSON of a struct keeps NULL positions apart: ``xxhash64('a', NULL)`` equals
``xxhash64(NULL, 'a')``, but their JSON differs.  Uniqueness is verified by
the star checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: Column | str) -> Column:
    """A bigint id for the natural key formed by ``cols``, by position.

    Fields are renamed by position, so the same values give the same id
    whatever the source columns are called.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).alias(f"k{i}") for i, c in enumerate(cols)]
    return F.xxhash64(F.to_json(F.struct(*parts)))
