"""Which punches count, and what they say about each employee's day.

Terminals resend their memory, so the same day is often reported by several files. For each
employee, date and direction the first file wins: its punches are *admitted*, and later files
cannot displace them.

A shared gate pass can hold a large share of all punches. Every operator here therefore reduces
punches on the map side before it shuffles, and no window sees more than one badge's distinct
minutes in a fixed span of time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.codes import ENTRY, EXIT
from shiftbook.functions.clocks import is_time_of_day
from shiftbook.schemas import EMPLOYEE_DAY_KEY

ADMISSION_KEY = [*EMPLOYEE_DAY_KEY, "direction"]
PUNCH_KEY = [*ADMISSION_KEY, "clock"]

_CLOCK_BITS = 12
_CLOCK_MASK = (1 << _CLOCK_BITS) - 1


def is_usable() -> Column:
    """Whether a punch is an entry or an exit at a real time of day."""
    return F.col("direction").isin(ENTRY, EXIT) & is_time_of_day(F.col("clock"))


def is_entry() -> Column:
    return F.col("direction") == ENTRY


def is_exit() -> Column:
    return F.col("direction") == EXIT


def filter_by_direction(punches: DataFrame, direction: int) -> DataFrame:
    """The usable entries or the usable exits."""
    return punches.filter((F.col("direction") == direction) & is_usable())


def filter_open_day(punches: DataFrame, open_day: date) -> DataFrame:
    """The punches that belong in the live table."""
    return punches.filter(F.col("work_date") == open_day)


def deduplicate_punches(punches: DataFrame) -> DataFrame:
    """Each usable punch once, with the `file_seq` of the first file that reported it."""
    first_report = F.min("file_seq").alias("file_seq")
    return punches.filter(is_usable()).groupBy(*PUNCH_KEY).agg(first_report)


def mark_admitted(punches: DataFrame) -> DataFrame:
    """The distinct usable punches, with `admitted` saying whether their file won."""
    winning_file = F.min("file_seq").over(Window.partitionBy(*ADMISSION_KEY))
    return deduplicate_punches(punches).withColumn(
        "admitted", F.col("file_seq") == winning_file
    )


def admit_new_punches(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """The punches that a batch of later files adds to those already admitted in `seen`."""
    winners = mark_admitted(batch).filter("admitted").drop("admitted")
    return winners.join(seen, ADMISSION_KEY, "left_anti")


def copy_exits_to_previous_day(punches: DataFrame) -> DataFrame:
    """Each punch, plus a copy of each exit dated the day before and flagged `next_day`.

    A night shift ends on the next date. With the copies, one aggregation by employee and date
    sees both days, where a self-join would shuffle the punches twice.
    """
    copies = F.when(is_exit(), F.lit([False, True])).otherwise(F.lit([False]))
    lent = punches.withColumn("next_day", F.explode(copies))
    return lent.withColumn(
        "work_date", F.date_sub("work_date", F.col("next_day").cast("int"))
    )


def aggregate_daily_clocks(punches: DataFrame, overnight: bool = False) -> DataFrame:
    """One row per employee and date with the admitted clocks that matter, as integer HHMM.

    `entry` is the earliest admitted entry and `exit` the latest admitted exit. With `overnight`,
    `next_exit` is the earliest admitted exit of the next date. Each comes with the file that won,
    as in `entry_file_seq`.
    """
    usable = punches.filter(is_usable())
    if overnight:
        usable = copy_exits_to_previous_day(usable)
    next_day = F.col("next_day") if overnight else F.lit(False)
    picks = [
        *_admitted_clock("entry", is_entry(), latest=False),
        *_admitted_clock("exit", is_exit() & ~next_day, latest=True),
    ]
    if overnight:
        picks += _admitted_clock("next_exit", next_day, latest=False)
    return usable.groupBy(*EMPLOYEE_DAY_KEY).agg(*picks)


def clocks_before_cutoff(clocks: DataFrame, cutoff: Column) -> DataFrame:
    """`day_clocks` columns as they stood before the file numbered `cutoff` was loaded.

    Since the first file wins, a clock had its final value by then or none at all.
    """
    names = [name for name in ("entry", "exit", "next_exit") if name in clocks.columns]
    return clocks.withColumns(
        {
            name: F.when(F.col(f"{name}_file_seq") < cutoff, F.col(name))
            for name in names
        }
    )


def _admitted_clock(name: str, among: Column, latest: bool) -> list[Column]:
    # File and clock are packed into one number, so that a plain `min` picks both and the
    # aggregation stays hash-based. A minimum over structs would sort every punch first.
    def in_order(clock: Column) -> Column:
        return _CLOCK_MASK - clock if latest else clock

    best = F.min(
        F.when(among, F.col("file_seq") * (1 << _CLOCK_BITS) + in_order(F.col("clock")))
    )
    return [
        in_order(best.bitwiseAND(_CLOCK_MASK)).cast("int").alias(name),
        F.shiftright(best, _CLOCK_BITS).alias(f"{name}_file_seq"),
    ]
