"""Track each key's row history in Spark's state store and emit it when it changes."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Cap the rows per key, because a key's state is read and written as a single value.
MAX_HISTORY_ROWS = 10_000

_PART = "_part"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def with_history(
    stream: DataFrame, keys: Sequence[str], *, smallest_only: bool = False
) -> DataFrame:
    """Emit a key's distinct rows ``before`` and ``after`` each batch that adds a new row for it.

    With ``smallest_only``, keep only the minimum row per key, comparing columns left to right with
    NULLs first. State never expires, so late data is never dropped. A key that exceeds
    ``MAX_HISTORY_ROWS`` has its history permanently evicted: its stored rows and all later rows are
    emitted as ``overflow``. Use ``select_part`` to select one of the three outputs.
    """
    max_rows = MAX_HISTORY_ROWS

    def build_output(**entries_by_part: Collection[str]) -> pd.DataFrame:
        rows = [
            (part, entry)
            for part, entries in entries_by_part.items()
            for entry in entries
        ]
        return pd.DataFrame(rows, columns=[_PART, "entry"])

    def sort_key(entry: str) -> list[tuple]:
        return [(value is not None, value) for value in json.loads(entry).values()]

    def update_state(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        before, has_overflowed = state.getOption or ([], False)
        after = set(before)
        for chunk in chunks:
            after.update(chunk["entry"])
            if smallest_only:
                after = {min(after, key=sort_key)}
            elif has_overflowed or len(after) > max_rows:
                yield build_output(overflow=after)
                before, after, has_overflowed = [], set(), True
        if after != set(before):
            yield build_output(before=before, after=after)
        state.update((list(after), has_overflowed))

    grouped = stream.select(
        *keys, F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS).alias("entry")
    ).groupBy(*keys)
    schemas = (
        f"{_PART} string, entry string",
        "entries array<string>, has_left boolean",
    )
    history_df = grouped.applyInPandasWithState(
        update_state, *schemas, "append", GroupStateTimeout.NoTimeout
    )
    return history_df.select(
        _PART, F.from_json("entry", stream.schema, _LOSSLESS_JSON_OPTIONS).alias("row")
    ).select(_PART, "row.*")


def select_part(batch_df: DataFrame, part: str) -> DataFrame:
    return batch_df.where(F.col(_PART) == part).drop(_PART)
