"""Match-day parsing.

Season files write the day as ``dd/mm/yyyy``, ``dd/mm/yy`` or ``yyyy-mm-dd``,
with one- or two-digit day and month.  Dates are always read day first; a
two-digit year 00-49 means 20xx and 50-99 means 19xx.  Anything else, and
impossible days such as 31/02, gives null.  Everything stays a JVM expression
inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shapes of the trimmed text: yyyy-mm-dd, dd/mm/yy and dd/mm/yyyy,
# with one- or two-digit day and month.
DATE_SHAPE = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4}))$"
# Two-digit years below this pivot belong to the 2000s, the rest to the 1900s.
CENTURY_PIVOT = 50


def parse_match_date(text: Column) -> Column:
    """Parse a raw ``Date`` text column into a ``DateType`` column (null if invalid).

    One shape test picks the single format that can apply, then one strict
    parse rejects impossible days (a failed parse is costly, so no row is
    tried against formats that cannot match).  Two-digit years parse as
    20yy and move back a century from the pivot on.
    """
    s = F.trim(text)
    short = F.try_to_date(s, "d/M/yy")
    short = F.when(F.year(short) >= 2000 + CENTURY_PIVOT, F.add_months(short, -1200)).otherwise(short)
    parsed = (F.when(F.substring(s, 5, 1) == "-", F.try_to_date(s, "yyyy-M-d"))
              .when(F.length(F.substring_index(s, "/", -1)) == 4, F.try_to_date(s, "d/M/yyyy"))
              .otherwise(short))
    return F.when(s.rlike(DATE_SHAPE), F.when(F.year(parsed) > 0, parsed))
