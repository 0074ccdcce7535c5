"""Deterministic random sampling based on a seed and a row key, independent of partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reservelake.functions.sql_text import string_literal


class RandomSampler:
    """Samples one independent value per name and row key, given by the ``identity`` columns."""

    def __init__(self, seed: int, *identity: str):
        self._hashed = ", ".join([f"{seed}L", *identity])

    def uniform(self, name: str, low: float, high: float) -> Column:
        """Sample a double uniformly from ``[low, high)``."""
        bits = (
            f"shiftrightunsigned(xxhash64({string_literal(name)}, {self._hashed}), 11)"
        )
        return F.expr(f"{low}D + {high - low}D * ({bits} / {2**53}D)")

    def whole(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return F.floor(self.uniform(name, 0, high - low + 1)).cast("int") + low

    def choice(self, name: str, options: Sequence) -> Column:
        """Sample one of ``options`` with equal probability."""
        return F.get(F.lit(list(options)), self.whole(name, 0, len(options) - 1))
