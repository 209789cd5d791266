"""Time-period report definitions shared by batch and streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PeriodReport:
    """A two-stage report that can be computed incrementally.

    ``file`` transforms any subset of the input into intermediate records, and ``judge`` turns all of a period's
    intermediate records into its report rows.

    ``period`` lists the columns that identify a period in both outputs, ``day`` is an expression for the period's
    day number, and ``labels`` identify the rows within a period. Late-arriving data only requires recomputing the
    affected periods.
    """

    file: Step
    judge: Step
    period: list[str]
    day: str
    labels: Sequence[str] = ()

    def of(self, df: DataFrame) -> DataFrame:
        return self.judge(self.file(df))
