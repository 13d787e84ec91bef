"""Business constants and default parameters shared by the jobs."""

from datetime import date, datetime

# Codes from the order system's enumeration table: a delivery type, a reject reason and status groups.
PICKUP_TYPE = "INSTORE_PICKUP"
CANCELLED_BY_CUSTOMER = "CANCELLED_BY_CUSTOMER"
CANCELLED = "CANCELLED"
PICKED = "PICKED"
NOT_STARTED_STATUSES = ("SENT_TO_WAREHOUSE", "WAVED")
FINISHED_STATUSES = (
    "PACKED",
    "SHIPPED",
    "READY_FOR_PICKUP",
    "PICKUP_COMPLETE",
    "RETURNED_TO_FLOOR",
    "PARTIALLY_PICKED_UP",
)
COLLECTED_STATUSES = ("PICKUP_COMPLETE", "PARTIALLY_PICKED_UP")
RETURNED_STATUS = "RETURNED_TO_FLOOR"

# The order system records all timestamps as local time in this time zone.
SYSTEM_TIMEZONE = "Australia/Melbourne"

# Tax rate included in prices, in percent.
TAX_PERCENT = 10

# Consignments that reach a store before CUTOFF_HOUR on a business day are due at DUE_HOUR the same day.
CUTOFF_HOUR = 12
DUE_HOUR = 15

# Pickup promises with a shorter lead time than this are excluded from the store's SLA.
MIN_PROMISE_MINUTES = 100

# Default report start dates.
REPORTS_SINCE = date(2023, 1, 1)
DUE_TIMES_SINCE = date(2023, 6, 1)
OPEN_ORDERS_SINCE_YEAR = 2023

# Default as-of time, in SYSTEM_TIMEZONE. Jobs never read the system clock, so reruns are deterministic.
AS_OF = datetime(2024, 5, 13)

# End of the last closed period: the last activity date, and the latest sent time for pickups.
CLOSED_UNTIL = date(2024, 4, 28)
CLOSED_PICKUPS_UNTIL = datetime(2024, 4, 27)

# Weekly as-of times (Mondays) that a replay steps through.
SNAPSHOT_TIMES = (
    datetime(2024, 4, 29),
    datetime(2024, 5, 6),
    datetime(2024, 5, 13),
    datetime(2024, 5, 20),
)

# Train/test split dates: models train on records sent or ordered before these dates and predict the rest.
TRAIN_BEFORE = date(2024, 1, 1)
FORECAST_FROM = date(2024, 4, 15)

# Ingestion-time cutoffs used to split an extract for the initial load of a stored table.
MERGE_BOUNDARIES = (date(2024, 4, 1), date(2024, 4, 29))
SPLITS_FIRST_LOAD = date(2024, 4, 29)
PSR_FIRST_LOAD = date(2024, 4, 15)

# Default backfill date range (four weeks).
BACKFILL_FIRST_DAY = date(2024, 4, 1)
BACKFILL_LAST_DAY = date(2024, 4, 28)
