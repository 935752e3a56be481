"""Which version of a report counts, decided from keyed streaming state.

The state holds two values per report: when its earliest version landed, and which load stored it. A
micro-batch therefore costs as much as the reports in it, however long the stored history is.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from blotter.plans.fact import require_report_numbers
from blotter.streaming.sources import batch_name

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# The only store that supports state of this kind.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Set by Spark for every task of a stream; the same when a batch is run again.
BATCH_ID = "streaming.sql.batchId"

LANDED, TAKEN, REPLACED_IN = "_landed", "_taken", "_replaced_in"
STATE = T.StructType([T.StructField("landed", T.LongType()), T.StructField("load", T.StringType())])


class FirstVersions(StatefulProcessor):
    """Marks the version of each report that is earlier than all before it."""

    def __init__(self, columns: list[str]) -> None:
        self._columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._first = handle.getValueState("first", STATE)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self._first.update((initialState[LANDED], None))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        rows = list(rows)
        first = min(rows, key=lambda row: row[LANDED])
        known = self._first.get() if self._first.exists() else None
        taken = known is None or first[LANDED] < known[0]
        if taken:
            load = batch_name(int(TaskContext.get().getLocalProperty(BATCH_ID)))
            self._first.update((first[LANDED], load))
        marked = Row(*self._columns, TAKEN, REPLACED_IN)
        for row in rows:
            mine = taken and row is first
            yield marked(*[row[c] for c in self._columns], mine, known[1] if mine and known else None)

    def close(self) -> None:
        pass


def mark_first_versions(reports: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Add to a stream of reports _taken, true for a report's version that lands before all known ones, and
    _replaced_in, the load whose row of the report it outdates. Other versions pass too, since their
    codes and texts still count for the dimensions.

    `stored` (dr_no) are reports known before the stream first starts; nothing replaces those. A report's
    versions within one micro-batch are held in memory together.
    """
    columns, landed = reports.columns, F.unix_micros("ingested_at").alias(LANDED)
    schema = T.StructType([*reports.schema.fields, T.StructField(TAKEN, T.BooleanType()),
                           T.StructField(REPLACED_IN, T.StringType())])
    initial = None if stored is None else stored.select("dr_no", F.lit(0).cast("long").alias(LANDED)).groupBy("dr_no")
    return (require_report_numbers(reports).select("*", landed).groupBy("dr_no")
            .transformWithState(FirstVersions(columns), schema, "Update", "None", initial))
