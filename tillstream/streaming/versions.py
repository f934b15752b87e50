"""Latest version per key on a stream, with a processing-time hold.

A key's first row starts a hold of ``hold_ms`` of processing time; rows of the
key that arrive meanwhile compete by their version columns (compared by
their types; a tie goes to the later arrival).  When the hold ends the winning
row is emitted and the key is forgotten, so state lives only for the hold.
A version arriving after its key was emitted starts a new hold and is
emitted again; readers that need one row per key read the output through
``sources.sinks.latest_view``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from tillstream.functions.text import ship_by_value


def _hold(columns: list[str], version: list[str], hold_ms: int):
    def run(key, batches, state):
        if state.hasTimedOut:
            best = dict(zip(columns, state.get))
            state.remove()
            yield pd.DataFrame([best], columns=columns)
            return
        best = dict(zip(columns, state.get)) if state.exists else None
        started = best is not None
        for pdf in batches:
            part = pdf[columns]
            for row in part.astype(object).where(pd.notna(part), None).to_dict("records"):
                row = {c: v.to_pydatetime() if isinstance(v, pd.Timestamp) else v for c, v in row.items()}
                if best is None or [row[v] for v in version] >= [best[v] for v in version]:
                    best = row
        if best is not None:
            state.update(tuple(best[c] for c in columns))
            if not started:
                state.setTimeoutDuration(hold_ms)
    return run


def latest_version_stream(df: DataFrame, key: str, version: Sequence[str], hold_ms: int = 5_000) -> DataFrame:
    """Per key, the highest-version row seen during its hold (same columns as ``df``)."""
    ship_by_value(__name__)
    columns = df.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.groupBy(key).applyInPandasWithState(
        _hold(columns, list(version), hold_ms), schema, schema, "append",
        GroupStateTimeout.ProcessingTimeTimeout)
