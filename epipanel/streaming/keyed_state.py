"""Per-key state functions of the streaming jobs.

Each function receives one key's rows of one micro-batch as pandas frames
plus its ``GroupState`` and yields output rows; Spark routes keys, stores
state and shuffles. The module is registered with PySpark's cloudpickle to
travel by value, so executors need not have this package installed. It
therefore imports nothing from the package.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])


_FLOWS = ["new_cases", "new_deaths", "version"]


def _stored_days(state: GroupState) -> tuple[pd.DataFrame, int]:
    """A location's stored daily flows, indexed by ISO day, and its output
    version."""
    if not state.exists:
        empty = pd.DataFrame({c: pd.Series(dtype="int64") for c in _FLOWS})
        return empty.rename_axis("day"), 0
    stored = json.loads(state.get[0])
    frame = pd.DataFrame({c: stored[c] for c in _FLOWS}, index=pd.Index(stored["day"], name="day"))
    return frame.astype("int64"), state.get[1]


def running_totals(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One location: keep its current daily flows and re-emit the running
    totals from the earliest changed day onwards. A day changes when the
    batch brings a newer flow version of it than the one stored."""
    (location,) = key
    incoming = pd.concat([pdf[["date", *_FLOWS]] for pdf in batches], ignore_index=True)
    if incoming.empty:
        return
    stored, version = _stored_days(state)
    incoming["day"] = pd.to_datetime(incoming["date"]).dt.strftime("%Y-%m-%d")
    newest = (
        incoming.sort_values("version", kind="stable")
        .drop_duplicates("day", keep="last")
        .set_index("day")[_FLOWS]
        .astype("int64")
    )
    before = stored["version"].reindex(newest.index)
    changed = newest[before.isna() | (newest["version"] > before)]
    if changed.empty:
        return
    stored = pd.concat([stored.drop(changed.index, errors="ignore"), changed]).sort_index()
    version += 1
    state.update(
        (
            json.dumps({"day": stored.index.tolist(), **{c: stored[c].tolist() for c in _FLOWS}}),
            version,
        )
    )
    totals = stored[["new_cases", "new_deaths"]].cumsum()
    out = totals[totals.index >= changed.index.min()]
    yield pd.DataFrame(
        {
            "location": location,
            "date": pd.to_datetime(out.index).date,
            "total_cases": out["new_cases"].to_numpy(),
            "total_deaths": out["new_deaths"].to_numpy(),
            "version": version,
        }
    )
