"""Track the latest quotes for each session in Spark's state store.

A micro-batch reads state only for the sessions it contains, regardless of the total session count.
Entries are serialized as strings prefixed with a sort key, so Python only has to sort them.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    lpad,
    posexplode,
    struct,
    substr,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from parcelval.functions.periods import (
    MICROSECOND_TIMESTAMP_OPTIONS,
    epoch_microseconds,
)
from parcelval.operators.sessions import HISTORY_LENGTH

_SORT_KEY_DIGITS = 32
_ROWS_HELD = 100_000


def stream_history_updates(entries: DataFrame) -> DataFrame:
    """Emit the full history, with ``position``, of each session updated in a micro-batch.

    Recency is determined by ``ts``, then ``request_id``. A duplicate request is either still in the
    history, where it stays unchanged, or too old to re-enter, so no other IDs need to be stored.
    Each task keeps only the latest rows per session before the shuffle. This mitigates skew: even a
    session with a third of all requests costs its stateful task no more than any other session.
    """
    payload_df = entries.drop("session_id")
    payload_json = to_json(struct(*payload_df.columns), MICROSECOND_TIMESTAMP_OPTIONS)
    entry = concat(
        _to_sortable_hex(epoch_microseconds("ts")),
        _to_sortable_hex(col("request_id")),
        payload_json,
    )
    encoded = entries.select("session_id", entry.alias("entry"))
    state_schema = "entries array<string>"
    histories = (
        encoded.mapInArrow(_prune_history_candidates, encoded.schema)
        .groupBy("session_id")
        .applyInPandasWithState(
            _remember,
            f"session_id long, {state_schema}",
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    stored_json = substr("entry", lit(_SORT_KEY_DIGITS + 1))
    decoded = from_json(stored_json, payload_df.schema, MICROSECOND_TIMESTAMP_OPTIONS)
    return (
        histories.select("session_id", posexplode("entries").alias("index", "entry"))
        .withColumn("entry", decoded)
        .selectExpr("session_id", "index + 1 AS position", "entry.*")
    )


def _to_sortable_hex(number: Column) -> Column:
    return lpad(F.hex(number.bitwiseXOR(-(2**63))), _SORT_KEY_DIGITS // 2, "0")


def _prune_history_candidates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that could enter a session's history, using a bounded buffer."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > 2 * _ROWS_HELD:
            buffer = [_get_latest_entries(buffer)]
            if len(buffer[0]) > _ROWS_HELD:
                yield buffer.pop()
    if buffer:
        yield _get_latest_entries(buffer)


def _get_latest_entries(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    (rows,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    rows = rows.sort_by([("session_id", "ascending"), ("entry", "descending")])
    session_codes, sort_key_codes = (
        column.dictionary_encode("encode").indices.to_numpy()
        for column in (
            rows["session_id"],
            pc.utf8_slice_codeunits(rows["entry"], 0, _SORT_KEY_DIGITS),
        )
    )
    unique_idx = np.flatnonzero(
        np.diff(session_codes, prepend=-1) | np.diff(sort_key_codes, prepend=-1)
    )
    ranks = np.arange(len(unique_idx)) - session_codes[unique_idx].searchsorted(
        session_codes[unique_idx]
    )
    return rows.take(unique_idx[ranks < HISTORY_LENGTH])


def _remember(
    key: tuple, parts: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    existing = list(state.get[0]) if state.exists else []
    incoming = [entry for pdf in parts for entry in pdf["entry"].tolist()]
    by_sort_key = {entry[:_SORT_KEY_DIGITS]: entry for entry in incoming + existing}
    latest = sorted(by_sort_key.values(), reverse=True)[:HISTORY_LENGTH]
    if latest != existing:
        state.update((latest,))
        yield pd.DataFrame({"session_id": key, "entries": [latest]})
