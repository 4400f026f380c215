"""The best entries of many ranked lists inside one task, and of all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Leaders:
    """The ``k`` best entries of each list: highest score first, equal scores by smallest id.

    Entries come in batches.  ``least`` holds for each list the score that a new entry must
    reach to matter, so callers can leave out the rest.  Further columns travel along.
    """

    def __init__(self, lists: int, k: int, least: int):
        self.k, self.least = k, np.full(lists, least, np.int64)
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.settled = self.waiting = 0

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray, *further: np.ndarray) -> None:
        self.parts.append((lists, scores, ids, *further))
        self.waiting += len(ids)
        if self.waiting > self.settled + len(self.least):
            self.settle()

    def settle(self) -> tuple[np.ndarray, ...]:
        """The best entries so far, in order; nothing may be asked before the first entries came."""
        columns = [np.concatenate(x) for x in zip(*self.parts, strict=True)]
        order = np.lexsort((columns[2], -columns[1], columns[0]))
        lists = columns[0][order]
        place = np.arange(len(order)) - np.searchsorted(lists, lists)
        best = tuple(x[order[place < self.k]] for x in columns)
        full = place[place < self.k] == self.k - 1
        self.least[best[0][full]] = best[1][full]
        self.parts, self.settled, self.waiting = [best], len(best[0]), 0
        return best


def ranked(entries: DataFrame, lists: list[str], tie: str, k: int) -> DataFrame:
    """The ``k`` rows of highest score in each list with their rank from 1, equal scores by smallest ``tie``."""
    order = Window.partitionBy(*lists).orderBy(F.desc("score"), tie)
    return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
