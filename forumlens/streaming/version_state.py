"""Version tracking of posts for the streaming activity counts (runs on executors).

The module is pickled by value, so executors need only pandas, not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

#: Stands for NULL and sorts below every value, as in the batch job's "greatest first, NULL last".
MISSING = -2**63
#: The post's Id and its version order; type and owner are part of that order.
COLUMNS = ["Id", "v0", "v1", "v2", "v3", "v4", "v5"]
_TYPE, _OWNER = COLUMNS.index("v3"), COLUMNS.index("v4")


def _newest(rows: np.ndarray) -> np.ndarray:
    """The greatest version of every Id, by Id."""
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.append(rows[1:, 0] != rows[:-1, 0], True)[:len(rows)]]


def _contributions(rows: np.ndarray, sign: int) -> pd.DataFrame:
    rows = rows[(rows[:, _OWNER] != MISSING) & np.isin(rows[:, _TYPE], (1, 2))]
    return pd.DataFrame({"OwnerUserId": rows[:, _OWNER], "answers": sign * (rows[:, _TYPE] == 2), "questions": sign * (rows[:, _TYPE] == 1)})


def track_versions(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Keep the newest versions of a block of posts in state and emit the count changes that newer ones cause."""
    old = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(-1, len(COLUMNS))
    now = old
    for pdf in batches:
        now = _newest(np.concatenate([now, pdf[COLUMNS].to_numpy(np.int64)]))
    # Posts never leave the state, so every old row has its successor in the new ones.
    place = np.searchsorted(now[:, 0], old[:, 0])
    replaced = (now[place] != old).any(axis=1)
    fresh = np.ones(len(now), bool)
    fresh[place[~replaced]] = False
    if not fresh.any():
        return
    state.update((now.tobytes(),))
    changes = pd.concat([_contributions(now[fresh], +1), _contributions(old[replaced], -1)])
    if len(changes):
        yield changes.groupby("OwnerUserId", as_index=False).sum()


cloudpickle.register_pickle_by_value(sys.modules[__name__])
