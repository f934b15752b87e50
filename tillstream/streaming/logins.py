"""Streaming first logins per user and day, with the returning-user flag.

Each user's state is the last business day on which a login was kept, held
without expiry.  A batch's logins of a user are taken in event order; the
first one on a day after the stored day is emitted, flagged returning when
it comes more than ``gap_ms`` after the midnight that started the previous
login day.  Logins for a day at or before the stored day add nothing.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tillstream.functions.text import ship_by_value

DAY_MS = 86_400_000
OFFSET_MS = 8 * 3_600_000
OUTPUT = ("uid string, login_day bigint, kafka_partition int, kafka_offset bigint, ts bigint, "
          "previous_login_day bigint, is_returning boolean")
STATE = "last_day bigint"


def _user_logins(gap_ms: int):
    def run(key, batches, state):
        last = state.get[0] if state.exists else None
        out = []
        for pdf in batches:
            pdf = pdf.sort_values(["ts", "kafka_partition", "kafka_offset"], kind="stable")
            for r in pdf.itertuples(index=False):
                day = (int(r.ts) + OFFSET_MS) // DAY_MS
                if last is not None and day <= last:
                    continue
                returning = last is not None and int(r.ts) - (last * DAY_MS - OFFSET_MS) > gap_ms
                out.append((key[0], day, int(r.kafka_partition), int(r.kafka_offset), int(r.ts), last, returning))
                last = day
        if last is not None:
            state.update((last,))
        if out:
            yield pd.DataFrame(out, columns=["uid", "login_day", "kafka_partition", "kafka_offset", "ts",
                                             "previous_login_day", "is_returning"])
    return run


def login_stream(pages: DataFrame, gap_ms: int = 7 * DAY_MS) -> DataFrame:
    """First login per user and business day from a page stream, as logins arrive."""
    ship_by_value(__name__)
    logins = pages.filter(F.col("uid").isNotNull()
                          & (F.col("last_page_id").isNull() | (F.col("last_page_id") == "login")))
    rows = logins.select("uid", "kafka_partition", "kafka_offset", "ts")
    out = rows.groupBy("uid").applyInPandasWithState(
        _user_logins(gap_ms), OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)
    return out.select("uid", F.date_from_unix_date(F.col("login_day").cast("int")).alias("login_date"),
                      "kafka_partition", "kafka_offset", "ts",
                      F.date_from_unix_date(F.col("previous_login_day").cast("int")).alias("previous_login_date"),
                      "is_returning")
