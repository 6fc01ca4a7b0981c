"""File naming convention and arrival deadlines for daily drops."""

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyport.functions.columns import ColumnOrName, column

# Match DD_MM_YYYY, excluding dates that are invalid in every year, because failed casts are slow.
_DATE_PATTERN = "(?!30_02|31_0[2469]|31_11)(?:0[1-9]|[12][0-9]|3[01])_(?:0[1-9]|1[0-2])_(?!0000)[0-9]{4}"


@dataclass(frozen=True)
class DropSchedule:
    """Daily schedule: each run begins at ``start`` and waits up to ``wait`` for the prior day's file.

    Files are named ``<prefix>_DD_MM_YYYY.csv``. All times are timezone-naive UTC.
    """

    prefix: str = "trade_raw"
    start: timedelta = timedelta(hours=10)
    wait: timedelta = timedelta(hours=2)

    def file_for_run(self, run_date: date) -> str:
        """Return the file name expected by the run on ``run_date``."""
        return f"{self.prefix}_{run_date - timedelta(days=1):%d_%m_%Y}.csv"

    def deadline_for_run(self, run_date: date) -> datetime:
        """Return the inclusive file arrival deadline for the run on ``run_date``."""
        return datetime.combine(run_date, time()) + self.start + self.wait

    def is_drop(
        self, name: str, start_date: date | None = None, end_date: date | None = None
    ) -> bool:
        """Check whether ``name`` is a drop dated from ``start_date`` to ``end_date``, inclusive."""
        match = re.fullmatch(rf"{re.escape(self.prefix)}_({_DATE_PATTERN})\.csv", name)
        try:
            day = match and datetime.strptime(match[1], "%d_%m_%Y").date()
        except ValueError:
            return False
        return bool(day) and (start_date or day) <= day <= (end_date or day)

    def drop_date(self, file_name: ColumnOrName = "source_file") -> Column:
        """Parse the date from a drop's file name; return null for other names or invalid dates."""
        name = column(file_name)
        day, month, year = (
            F.substring(
                name, len(self.prefix) + "_DD_MM_YYYY".index(part) + 1, len(part)
            )
            for part in ("DD", "MM", "YYYY")
        )
        is_drop = name.rlike(rf"\A{re.escape(self.prefix)}_{_DATE_PATTERN}\.csv\z")
        return F.when(is_drop, F.concat_ws("-", year, month, day).try_cast("date"))

    def file_name(self, drop_date: Column) -> Column:
        """Build the file name for ``drop_date``."""
        formatted_date = F.date_format(drop_date, "dd_MM_yyyy")
        return F.concat(F.lit(f"{self.prefix}_"), formatted_date, F.lit(".csv"))

    def run_start(self, run_date: Column) -> Column:
        """Return the start timestamp of the run on ``run_date``."""
        return run_date.cast("timestamp_ntz") + F.lit(self.start)

    def deadline(self, run_date: Column) -> Column:
        """Return the file arrival deadline for the run on ``run_date``."""
        return self.run_start(run_date) + F.lit(self.wait)


DAILY = DropSchedule()
