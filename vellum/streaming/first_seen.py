"""Telling first arrivals from copies in a stream, and forgetting them in time.

Every row has a deadline after which none of its copies can count. Rows are grouped
by the day of their deadline and a hash of their id. A group remembers the ids it has
seen, and an event-time timer clears it once the stream has passed the deadline. So
the state holds only ids that can still come again, a row dated ahead is remembered
for as long as it takes, and no group grows with the stream.

A group reads the ids it has seen once per micro-batch and adds the new ones in one
piece, so a row costs no lookup of its own. Copies in one micro-batch are settled by the
earliest arrival.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, StructField, StructType

#: Groups that the ids of one deadline day are spread over, unless told otherwise.
PARTS = 16
_DAY_MILLIS = 24 * 3600 * 1000


class _FirstSeen(StatefulProcessor):
    """Marks each id of a group's rows as new or seen before."""

    def __init__(self, ids: Sequence[str], arrival: str, kept: Sequence[str]):
        self._ids, self._arrival, self._kept = list(ids), arrival, list(kept)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._seen = handle.getListState("seen", "kind int, ids array<string>")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        batch = pd.concat(rows).sort_values(self._arrival, kind="stable", ignore_index=True)
        self._handle.registerTimer(int(key[0]))
        seen: list[list[str]] = [[] for _ in self._ids]
        for kind, ids in self._seen.get():
            seen[kind].extend(ids)
        for kind, name in enumerate(self._ids):
            ids = batch[name]
            batch[name] = ~(ids.duplicated() | ids.isin(seen[kind]))
            if batch[name].any():
                self._seen.appendValue((kind, ids[batch[name]].tolist()))
        yield batch.loc[batch[self._ids].any(axis=1), [*self._kept, *self._ids]]

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        self._seen.clear()
        return iter(())

    def close(self) -> None:
        pass


def first_seen(
    rows: DataFrame, ids: Mapping[str, Column], spread: Column, deadline: Column, arrival: str, disorder: str, keep: Sequence[str], parts: int = PARTS
) -> DataFrame:
    """The columns ``keep`` of the stream's rows, with a flag for each of ``ids``
    that is true on the first arrival of its value. Rows without a new id are left out.

    No copy may count after ``deadline``. Rows that share an id must share ``spread``
    and the deadline. ``arrival`` names the time of arrival, and ``disorder`` is how
    far out of its order rows may come. Each day's ids are spread over ``parts``
    groups: as many as tasks should share a busy day, and the same number for as
    long as a checkpoint is used."""
    closes = ((F.floor(F.unix_millis(deadline) / _DAY_MILLIS) + 1) * _DAY_MILLIS).cast("long")
    marked = rows.withWatermark(arrival, disorder).select(
        closes.alias("_closes"), F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int").alias("_part"), arrival, *keep, *(c.alias(name) for name, c in ids.items())
    )
    fields = [marked.schema[name] for name in keep] + [StructField(name, BooleanType()) for name in ids]
    return marked.groupBy("_closes", "_part").transformWithStateInPandas(
        _FirstSeen(list(ids), arrival, keep), StructType([StructField(f.name, f.dataType) for f in fields]), "append", "eventTime"
    )
