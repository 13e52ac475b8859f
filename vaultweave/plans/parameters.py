"""Run parameters of the named queries.

A run is pinned to one business date and one load time, read once, so every
step of a job sees the same values.
"""

import datetime as dt

AS_OF = dt.date(2026, 10, 1)
LOAD_TS = dt.datetime(2026, 10, 1, 0, 0, 0)
# The batch a replay loads, as a session list.
REPLAY_SESSIONS = '[{"ssn": 45}, {"ssn": 46}]'
# Keyed orders source and the customer source its customer_id references.
ORDERS_SOURCE_ID = 1001
CUSTOMER_SOURCE_ID = 1101
