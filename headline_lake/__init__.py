"""headline_lake: a Spark-native lake for categorised headline feeds.

Fetch runs land JSON snapshots in a raw layer partitioned by category, run day
and run; loads flatten them into a trusted article table partitioned by
category and publication day; cursors record how far each layer has got.
Every operator is a plain function from DataFrame to DataFrame built on
Spark's built-in expressions, so the same plan runs on a laptop and on a
cluster.
"""

from headline_lake.schemas import CATEGORIES, TRUSTED_COLUMNS

__all__ = ["CATEGORIES", "TRUSTED_COLUMNS"]
