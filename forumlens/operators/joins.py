"""Left lookup of a fact table into a dimension keyed by a unique id.

One plan serves all sizes: an equi-join, which Spark turns into a broadcast where the
dimension proves small.  One asker can own a large share of all questions, and many
questions have no asker.  In a shuffle join Spark's adaptive execution splits such a
partition over several tasks (``spark.sql.adaptive.skewJoin.enabled``, on by default); each
reads the few dimension rows that it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """``fact`` left-joined to ``dim`` on ``fact_key = dim_key``; ``dim_key`` must be unique.

    The result has the fact's columns followed by the dimension's columns other than
    ``dim_key``, with one row per fact row.  Column names of the two sides must not
    overlap apart from the keys.
    """
    joined = fact.join(dim, fact[fact_key] == dim[dim_key], "left")
    return joined.select(*[fact[c] for c in fact.columns], *[dim[c] for c in dim.columns if c != dim_key])
