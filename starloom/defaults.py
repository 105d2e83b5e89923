"""Default business dates, which callers can override.

Transformations never read the system clock, so reruns on the same input are deterministic.
"""

from datetime import date, datetime

LOAD_TIME = datetime(2026, 1, 1)
PREVIOUS_LOAD_TIME = datetime(2025, 12, 31)
AS_OF = LOAD_TIME.date()

# Earlier dates are data entry errors or placeholders for "unknown".
EARLIEST_ORDER_DATE = date(1900, 1, 1)
EARLIEST_BIRTH_DATE = date(1924, 1, 1)

# Source systems use dates at or beyond these bounds as sentinels for "unknown" or "never".
PLACEHOLDER_DATES = (date(1900, 1, 1), date(2099, 12, 31))

# Models are trained on data before this date and evaluated on the following months.
TRAINING_CUTOFF = date(2025, 7, 1)
