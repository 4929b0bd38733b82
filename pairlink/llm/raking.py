"""Iterative proportional fitting (raking) on a cell table of any size.

Each cell has a key ``cell``, a token count ``n_tokens`` and a sampling ``rate``, which is capped at
1 when applied. For each margin d, ``slot_d`` identifies the cell's group and ``wanted_d`` is the
target token count for that whole group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least, lit, when

from pairlink.operators.skew import HotKeys, lookup, hint_shuffle_join
from pairlink.workspace import materialize

CELLS_IN_MEMORY_SETTING = "spark.pairlink.cellsInMemory"
DEFAULT_CELLS_IN_MEMORY = 200_000
TOLERANCE = 1e-6

_MAX_SWEEPS = 1000
_MAX_RATE = 1e12
_MIN_TOKENS = 1e-24
_MIN_PROBABILITY_CHANGE = 1e-9


def rake(cells: DataFrame, n_margins: int) -> tuple[DataFrame, float]:
    """Return the sampling ``probability`` per ``cell`` and the maximum relative error of any group.

    Iteration stops when every group meets its target or the probabilities converge. Small tables
    are fitted on the driver and large ones in Spark, with the same result.
    """
    limit = int(
        cells.sparkSession.conf.get(
            CELLS_IN_MEMORY_SETTING, str(DEFAULT_CELLS_IN_MEMORY)
        )
    )
    margins = range(n_margins)
    raker = (_LocalRaker if cells.count() <= limit else _DistributedRaker)(
        cells, margins
    )
    for _ in range(_MAX_SWEEPS):
        max_error, changed = raker.sweep()
        if max_error < TOLERANCE / n_margins or not changed:
            break
    return raker.probabilities(), max(map(raker.miss, margins))


class _LocalRaker:
    def __init__(self, cells: DataFrame, margins: range):
        table = cells.toArrow()
        group_keys = (table[f"slot_{d}"].combine_chunks().field(0) for d in margins)
        encoded = (
            keys.dictionary_encode(null_encoding="encode") for keys in group_keys
        )
        self.spark = cells.sparkSession
        self.keys = table["cell"]
        self.margins = margins
        self.members = [keys.indices.to_numpy() for keys in encoded]
        self.wanted = [table[f"wanted_{d}"].to_numpy() for d in margins]
        self.sizes = table["n_tokens"].to_numpy()
        self.rates = table["rate"].to_numpy()

    def sweep(self) -> tuple[float, bool]:
        """Scale to each margin in turn. Return the maximum error and whether any rate changed."""
        prev_rates, errors = self.rates, []
        for d in self.margins:
            scale, error = self._steps(d)
            self.rates = (self.rates * scale).clip(max=_MAX_RATE)
            errors.append(error)
        decreased = self.rates < prev_rates * (1 - _MIN_PROBABILITY_CHANGE)
        increased = self.rates > prev_rates * (1 + _MIN_PROBABILITY_CHANGE)
        return max(errors), (decreased | increased & (prev_rates < 1)).any()

    def miss(self, d: int) -> float:
        return self._steps(d)[1]

    def probabilities(self) -> DataFrame:
        table = pa.table({"cell": self.keys, "probability": self.rates.clip(max=1)})
        return self.spark.createDataFrame(table)

    def _steps(self, d: int) -> tuple[np.ndarray, float]:
        group_ids = self.members[d]
        targets = self.wanted[d]
        totals = np.bincount(group_ids, self.sizes * self.rates.clip(max=1))[group_ids]
        scale = np.divide(
            targets, totals, out=np.ones(len(totals)), where=totals > _MIN_TOKENS
        )
        return scale, (np.abs(totals - targets) / targets.clip(min=1)).max(initial=0)


class _DistributedRaker:
    def __init__(self, cells: DataFrame, margins: range):
        self.cells, self.margins = cells, margins
        self.hot = [HotKeys.find(cells, f"slot_{d}") for d in margins]

    def sweep(self) -> tuple[float, bool]:
        """Scale to each margin in turn. Return the maximum error and whether any rate changed."""
        rate, prev_rate = col("rate"), col("before")
        updates = {
            "rate": least(rate * col("step"), lit(_MAX_RATE)),
            "worst": greatest("worst", "miss"),
        }
        self.cells = self.cells.withColumns({"before": rate, "worst": lit(0.0)})
        for d in self.margins:
            joined = lookup(
                self.cells,
                hint_shuffle_join(self._steps(d)),
                f"slot_{d}",
                hot=self.hot[d],
            )
            self.cells = _reset_size_estimate(
                materialize(joined.withColumns(updates).drop("step", "miss"))
            )
        decreased = rate < prev_rate * (1 - _MIN_PROBABILITY_CHANGE)
        increased = rate > prev_rate * (1 + _MIN_PROBABILITY_CHANGE)
        return tuple(
            self.cells.agg(
                F.max("worst"), bool_or(decreased | increased & (prev_rate < 1))
            ).first()
        )

    def miss(self, d: int) -> float:
        return self._steps(d).agg(F.max("miss")).first()[0]

    def probabilities(self) -> DataFrame:
        return self.cells.select("cell", _probability().alias("probability"))

    def _steps(self, d: int) -> DataFrame:
        total = F.sum(col("n_tokens") * _probability())
        target = F.max(f"wanted_{d}")
        return self.cells.groupBy(f"slot_{d}").agg(
            when(total > _MIN_TOKENS, target / total).otherwise(1.0).alias("step"),
            (F.abs(total - target) / greatest(target, lit(1.0))).alias("miss"),
        )


def _probability() -> Column:
    return least("rate", lit(1.0))


def _reset_size_estimate(df: DataFrame) -> DataFrame:
    """Reset Spark's size estimate, which survives checkpoints and is squared by each self-join."""
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )
