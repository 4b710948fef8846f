"""Count the rows that a piece of work shuffles, from the plans that it executes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(place) for place in range(sequence.size())]


def _iter_exchanges(plan) -> Iterator:
    name = plan.nodeName()
    if name == "Exchange":
        yield plan
    elif name == "AdaptiveSparkPlan":
        yield from _iter_exchanges(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_exchanges(plan.plan())
    for child in _scala_seq_to_list(plan.children()):
        yield from _iter_exchanges(child)


def count_shuffled_rows(work: Callable[[], object], carrying: str | None = None) -> int:
    """The rows shuffled for all that `work` writes and returns, or those `carrying` a column."""
    counts, write = [], DataFrameWriter.parquet

    def measure(rows: DataFrame) -> None:
        rows.collect()
        for exchange in _iter_exchanges(rows._jdf.queryExecution().executedPlan()):
            if carrying is None or carrying in exchange.schema().fieldNames():
                counts.append(exchange.metrics().apply("shuffleRecordsWritten").value())

    def measure_and_write(writer: DataFrameWriter, path: str) -> None:
        measure(writer._df)
        write(writer, path)

    with patch.object(DataFrameWriter, "parquet", measure_and_write):
        result = work()
    if isinstance(result, DataFrame):
        measure(result)
    return sum(counts)
