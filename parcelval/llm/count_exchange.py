"""Distribute corpus-wide key counts to every block of a corpus, with bounded fan-out.

An all-to-all exchange between blocks and shards would make the message count quadratic in corpus
size. Instead, each group of blocks shares a few aggregation nodes, one per key range. These sum
their incoming counts and forward requests for narrower ranges to the nodes of a larger group, until
one group spans the corpus. The totals then propagate back along the same routes. Each level has
roughly as many nodes as there are blocks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from parcelval.llm.arrays import compress_integers, decompress_integers
from parcelval.llm.frames import stored

REQUEST_DDL = "node long, asker long, keys binary, counts binary"
_RESPONSE_DDL = "node long, asker long, counts binary"


@dataclass(frozen=True)
class CountExchange:
    """Routing topology for ``blocks`` blocks, with at most ``fan_out`` receivers per sender."""

    blocks: int
    fan_out: int

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("The fan-out must be at least 2")

    @property
    def fans(self) -> list[int]:
        """Fan-out per level: both the number of groups merged and of subranges per key range."""
        fan_outs = [min(self.fan_out, self.blocks)]
        while (num_groups := math.ceil(self.blocks / math.prod(fan_outs))) > 1:
            fan_outs.append(min(self.fan_out, num_groups))
        return fan_outs

    def grouped(self, df: DataFrame, key: str) -> GroupedData:
        """Group by ``key``, with roughly one partition per block or node."""
        return df.repartition(self.blocks, key).groupBy(key)

    def requests(
        self, requester_id: int, keys: np.ndarray, counts: np.ndarray, level: int = 0
    ) -> pa.Table:
        """Split sorted key hashes by range into one delta-encoded request per node."""
        num_ranges = math.prod(self.fans[: level + 1])
        nodes = (
            requester_id
            - requester_id % num_ranges
            + ((keys >> np.uint64(32)).astype(np.int64) * num_ranges >> 32)
        )
        split_points = 1 + np.flatnonzero(np.diff(nodes))
        return pa.table(
            {
                "node": nodes[np.r_[0, split_points]],
                "asker": np.full(len(split_points) + 1, requester_id),
                "keys": [
                    _delta_encode(chunk) for chunk in np.split(keys, split_points)
                ],
                "counts": [
                    compress_integers(chunk) for chunk in np.split(counts, split_points)
                ],
            }
        )


def answer(requests: DataFrame, exchange: CountExchange) -> tuple[DataFrame, int, int]:
    """Run the exchange and return the responses, keyed by ``asker``.

    Also returns the total count over odd keys and the number of odd keys with a nonzero count.
    """
    routes = []
    for level in range(1, len(exchange.fans)):
        relayed = stored(_relay_requests(requests, exchange, level))
        routes.append(relayed.where("counts IS NULL"))
        requests = relayed.where("counts IS NOT NULL")
    ddl = f"{_RESPONSE_DDL}, total long, present long"
    responses = stored(
        exchange.grouped(requests, "node").applyInArrow(_aggregate_requests, ddl)
    )
    total, num_nonzero = responses.agg(F.sum("total"), F.sum("present")).first()
    for route in reversed(routes):
        cogrouped = exchange.grouped(route, "node").cogroup(
            exchange.grouped(responses, "asker")
        )
        responses = stored(cogrouped.applyInArrow(_relay_responses, _RESPONSE_DDL))
    return responses, total, num_nonzero


def _relay_requests(
    requests: DataFrame, exchange: CountExchange, level: int
) -> DataFrame:
    """Merge each node's incoming requests and forward them to the next level.

    Also emits routing rows, marked by null counts, that index each requester's keys in the merged
    keys.
    """

    def relay(incoming: pa.Table) -> pa.Table:
        keys, totals, key_indices = _merge_requests(incoming, in_order=True)
        routes = [
            incoming["node"],
            incoming["asker"],
            [*map(_delta_encode, key_indices)],
            [None] * len(incoming),
        ]
        outgoing = exchange.requests(incoming["node"][0].as_py(), keys, totals, level)
        return pa.concat_tables([outgoing, pa.table(routes, schema=outgoing.schema)])

    return exchange.grouped(requests, "node").applyInArrow(relay, REQUEST_DDL)


def decode_response_counts(answers: pa.Table) -> np.ndarray:
    """Decode the total counts, in the order of the requester's keys."""
    return np.concatenate(decompress_integers(answers.sort_by("node")["counts"]))


def _delta_encode(ascending: np.ndarray) -> bytes:
    return compress_integers(np.ediff1d(ascending, to_begin=ascending[:1]))


def _merge_requests(
    requests: pa.Table, in_order: bool
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each request's indices into those keys."""
    keys = [
        np.cumsum(deltas).view(np.uint64)
        for deltas in decompress_integers(requests["keys"])
    ]
    codes, distinct_keys = pd.factorize(np.concatenate(keys), sort=in_order)
    totals = np.zeros(len(distinct_keys), np.int64)
    np.add.at(totals, codes, np.concatenate(decompress_integers(requests["counts"])))
    return (
        distinct_keys,
        totals,
        np.split(codes, np.cumsum([len(chunk) for chunk in keys])[:-1]),
    )


def _aggregate_requests(requests: pa.Table) -> pa.Table:
    keys, totals, key_indices = _merge_requests(requests, in_order=False)
    odd_key_totals = totals[keys & 1 == 1]
    is_first = np.arange(len(key_indices)) == 0
    return (
        _build_responses(requests, totals, key_indices)
        .append_column("total", pa.array(is_first * odd_key_totals.sum()))
        .append_column("present", pa.array(is_first * np.count_nonzero(odd_key_totals)))
    )


def _relay_responses(routes: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(
        routes,
        decode_response_counts(answers),
        [*map(np.cumsum, decompress_integers(routes["keys"]))],
    )


def _build_responses(
    requests: pa.Table, totals: np.ndarray, key_indices: list[np.ndarray]
) -> pa.Table:
    """Build responses with the totals in request order, so that the keys can be omitted."""
    counts = pa.array([compress_integers(totals[indices]) for indices in key_indices])
    return requests.select(["node", "asker"]).append_column("counts", counts)
