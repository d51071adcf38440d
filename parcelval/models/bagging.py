"""Random forest training in a fixed number of passes, regardless of depth and number of trees.

1. Pilot trees trained on a hash-based sample select candidate thresholds (see ``thresholds``), and
   a pass over all rows locates the price steps exactly (see ``steps``). Binning by these thresholds
   maps the training rows to a bounded number of bin combinations, called cells.
2. Rows are range-partitioned by cell and row hash, which also splits skewed cells. Each task draws
   every tree's bootstrap sample and aggregates it to a count and a label sum per cell.
3. These histograms, whose size no longer depends on the row count, are shuffled by block of trees,
   and each task trains its block.

A row's bootstrap counts are determined by its id and the seed, and labels are summed as integers.
Unlike MLlib's, the forest is therefore bitwise identical under any partitioning or task retry.
"""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, lit, pmod, rint, xxhash64

from parcelval.models.forest import Forest, with_cell_index
from parcelval.models.steps import (
    STEPS_DDL,
    get_gaps_by_step,
    locate_steps,
    encode_step_neighborhoods,
)
from parcelval.models.thresholds import PILOT_TREES, PilotForest
from parcelval.models.trees import Trees, grow
from parcelval.schema import FEATURES, MEASURES, UNIT_PRICE
from parcelval.settings import DEFAULTS, Settings

# During training, cells are indexed as if each feature had this many bins.
CELL_SHAPE = (2**15,) * len(FEATURES)

_ROWS_PER_TASK = 5_000_000
_CELLS_PER_MESSAGE = 1_000
# Number of (tree, cell) pairs held per task and processed per batch, respectively.
_TALLIES_PER_TASK = 8_000_000
_HISTOGRAM_BATCH_SIZE = 100_000

_HISTOGRAM_DDL = "dataset long, block int, tally binary"
_NODE_DDL = "dataset long, tree long, node long, feature long, cut long, count long, mean double"


@dataclass(frozen=True)
class LabelScale:
    """Label quantization to integer steps above the minimum, as fine as 64-bit bootstrap sums allow."""

    lowest: float
    highest: float
    step: float

    @classmethod
    def of(cls, lowest: float, highest: float, rows: int) -> LabelScale:
        steps = 2 ** min(52, 61 - rows.bit_length())
        return cls(lowest, highest, (highest - lowest or 1.0) / steps)

    def prices(self, steps: np.ndarray) -> np.ndarray:
        return (self.lowest + steps * self.step).clip(self.lowest, self.highest)


def label_scale_aggregates() -> list[Column]:
    """Return the aggregate expressions needed to build a ``LabelScale``."""
    bounds = F.min(UNIT_PRICE).alias("lowest"), F.max(UNIT_PRICE).alias("highest")
    return [*bounds, F.count("*").alias("rows")]


def quantize_label(lowest: Column | float, step: Column | float) -> Column:
    """Quantize the unit price to an integer ``label`` on a ``LabelScale``."""
    return rint((col(UNIT_PRICE) - lowest) / step).cast("long").alias("label")


def luck(id_column: str, settings: Settings) -> Column:
    """Return the seeded row hash that determines all sampling decisions for a row."""
    return xxhash64(lit(settings.seed), col(id_column).cast("long")).alias("luck")


def in_pilot_sample(
    row_hash: Column | np.ndarray, rows: Column | int, settings: Settings
):
    """Return whether a row is sampled for threshold selection, given the total number of ``rows``."""
    return (row_hash % rows + rows) % rows < settings.pilot_rows


def train_pilot_trees(sample: pa.Table, settings: Settings) -> PilotForest:
    """Train the pilot trees on the measures and hashes of the rows selected by ``in_pilot_sample``."""
    sample = sample.sort_by([(name, "ascending") for name in ("luck", *MEASURES)])
    features = np.array([sample[name].to_numpy() for name in FEATURES])
    counts = _bootstrap_counts(
        sample["luck"].to_numpy(), np.arange(PILOT_TREES), settings.seed
    )
    return PilotForest.grow(
        features, sample[UNIT_PRICE].to_numpy(), counts, settings.min_leaf_rows
    )


def fit_forest(
    train: DataFrame, settings: Settings = DEFAULTS, id_column: str = "listing_id"
) -> Forest:
    """Fit a forest that predicts unit price from unscaled features, considering all at each split.

    Uses the Poisson bootstrap: each tree samples each row Poisson(1) times, which is sampling with
    replacement without coordination between rows. ``train`` is scanned up to five times.
    """
    train = train.select(*MEASURES, luck(id_column, settings))
    label_stats = train.agg(*label_scale_aggregates()).first()
    scale = LabelScale.of(*label_stats)
    rows = label_stats["rows"]
    pilot = train_pilot_trees(
        train.where(in_pilot_sample(col("luck"), rows, settings)).toArrow(), settings
    )

    train = train.select(
        "*", expr("0L AS dataset"), quantize_label(scale.lowest, scale.step)
    )
    gaps = {}
    if rows > settings.pilot_rows and pilot.steps():
        steps = from_json(
            lit(json.dumps(encode_step_neighborhoods(pilot.steps())[0].as_py())),
            STEPS_DDL,
        )
        gaps = get_gaps_by_step(
            locate_steps(train.withColumn("steps", steps)).toArrow()
        )
    thresholds = pilot.thresholds(gaps, rows, settings)

    binned = with_cell_index(train, thresholds, CELL_SHAPE).select(
        "dataset", "cell", "luck", "label"
    )
    max_cells = math.prod(len(values) + 1 for values in thresholds)
    trees = assemble_trees(
        train_forest_nodes(binned, rows, max_cells, settings).toArrow(), settings
    )
    trees.mean[:] = scale.prices(trees.mean)
    return Forest(trees, thresholds)


def train_forest_nodes(
    binned: DataFrame, rows: int, max_cells: int, settings: Settings
) -> DataFrame:
    """Train a forest per ``dataset`` from ``cell``, ``luck`` and ``label``, and return its nodes."""
    parallelism = binned.sparkSession.sparkContext.defaultParallelism
    histogram_size = settings.trees * min(rows, max_cells)
    num_blocks = min(
        settings.trees,
        parallelism * math.ceil(histogram_size / _TALLIES_PER_TASK / parallelism),
    )
    bagging = _Bagging(settings, np.array_split(np.arange(settings.trees), num_blocks))
    histogram_partitions = max(parallelism, rows // _ROWS_PER_TASK)
    tree_partitions = max(histogram_partitions, num_blocks)
    return (
        binned.repartitionByRange(histogram_partitions, "dataset", "cell", "luck")
        .sortWithinPartitions("dataset", "cell")
        .mapInArrow(bagging.tally, _HISTOGRAM_DDL)
        .withColumn(
            "grower",
            pmod(
                F.hash("dataset") % tree_partitions + col("block"), lit(tree_partitions)
            ),
        )
        .repartitionById(tree_partitions, "grower")
        .groupBy("grower", "dataset", "block")
        .applyInArrow(lambda messages: bagging.grow_block(messages), _NODE_DDL)
    )


def train_forest_locally(
    cells: np.ndarray, row_hashes: np.ndarray, labels: np.ndarray, settings: Settings
) -> Trees:
    """Train the same trees as ``train_forest_nodes`` for a dataset that fits in one task."""
    order = np.argsort(cells)
    num_blocks = min(
        settings.trees, math.ceil(settings.trees * len(cells) / _HISTOGRAM_BATCH_SIZE)
    )
    nodes = []
    for tree_ids in np.array_split(np.arange(settings.trees), num_blocks):
        counts = _bootstrap_counts(row_hashes[order], tree_ids, settings.seed)
        histogram = _Histogram.of_sorted(cells[order], counts, counts * labels[order])
        nodes.append(_build_tree_nodes(histogram, tree_ids, settings))
    return assemble_trees(pa.concat_tables(nodes), settings)


def assemble_trees(nodes: pa.Table, settings: Settings) -> Trees:
    """Assemble the trees of one dataset from a table of their nodes."""
    trees = Trees.blank(settings.trees, settings.max_depth)
    for name, values in vars(trees).items():
        values[nodes["tree"].to_numpy(), nodes["node"].to_numpy()] = nodes[
            name
        ].to_numpy()
    return trees


@dataclass(frozen=True)
class _Histogram:
    """Bootstrap counts and label sums, with one row per tree and one column per entry of ``cells``."""

    cells: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    @classmethod
    def of_sorted(
        cls, cells: np.ndarray, counts: np.ndarray, sums: np.ndarray
    ) -> _Histogram:
        """Build a histogram by summing consecutive entries that belong to the same cell."""
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        return cls(
            cells[starts], *(np.add.reduceat(x, starts, axis=1) for x in (counts, sums))
        )

    @classmethod
    def merged(cls, parts: Sequence[_Histogram]) -> _Histogram:
        """Merge histograms whose cell ranges overlap at most at their boundaries."""
        if len(parts) == 1:
            return parts[0]
        ordered = sorted(parts, key=lambda part: (part.cells[0], part.cells[-1]))
        columns = zip(*(vars(part).values() for part in ordered), strict=True)
        return cls.of_sorted(*(np.concatenate(arrays, axis=-1) for arrays in columns))

    def to_message(self, dataset: int, block: int) -> pa.RecordBatch:
        buffer = io.BytesIO()
        for values in vars(self).values():
            np.save(buffer, values.astype(np.min_scalar_type(values.max())))
        shuffle_key = {"dataset": [dataset], "block": np.int32([block])}
        return pa.record_batch(shuffle_key | {"tally": [buffer.getvalue()]})

    @classmethod
    def from_message(cls, tally: bytes) -> _Histogram:
        buffer = io.BytesIO(tally)
        return cls(*(np.load(buffer).astype(np.int64) for _ in fields(cls)))


@dataclass(frozen=True)
class _Bagging:
    """Executor-side aggregation and tree training. ``blocks`` holds the tree ids of each block."""

    settings: Settings
    blocks: list[np.ndarray]

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate rows sorted by dataset and cell into one histogram per block and cell range."""
        keyed_batches = (
            (dataset.as_py(), batch.filter(pc.equal(batch["dataset"], dataset)))
            for batch in batches
            for dataset in batch["dataset"].unique()
        )
        for dataset, group in groupby(keyed_batches, itemgetter(0)):
            for block, histogram in self._tallies(batch for _, batch in group):
                yield histogram.to_message(dataset, block)

    def _tallies(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, _Histogram]]:
        pending: dict[int, _Histogram] = {}
        for batch in batches:
            cells, row_hashes, labels = (
                batch[name].to_numpy() for name in ("cell", "luck", "label")
            )
            for block, trees in enumerate(self.blocks):
                counts = _bootstrap_counts(row_hashes, trees, self.settings.seed)
                histogram = _Histogram.of_sorted(cells, counts, counts * labels)
                pending[block] = (
                    _Histogram.merged([pending[block], histogram])
                    if block in pending
                    else histogram
                )
                if len(pending[block].cells) >= _CELLS_PER_MESSAGE:
                    yield block, pending.pop(block)
        yield from pending.items()

    def grow_block(self, messages: pa.Table) -> pa.Table:
        """Train one block of trees from all its histograms and return their nodes."""
        histogram = _Histogram.merged(
            [_Histogram.from_message(x.as_py()) for x in messages["tally"]]
        )
        nodes = _build_tree_nodes(
            histogram, self.blocks[messages["block"][0].as_py()], self.settings
        )
        return nodes.add_column(
            0, "dataset", pa.repeat(messages["dataset"][0], len(nodes))
        )


def _build_tree_nodes(
    tally: _Histogram, tree_ids: np.ndarray, settings: Settings
) -> pa.Table:
    bins = np.array(np.unravel_index(tally.cells, CELL_SHAPE), np.int16)
    limits = settings.max_depth, settings.min_leaf_rows
    max_active_nodes = (
        min(2**settings.max_depth, len(tally.cells) // max(1, settings.min_leaf_rows))
        // 2
    )
    batch_size = max(
        1,
        _HISTOGRAM_BATCH_SIZE
        // max(len(tally.cells), max_active_nodes * int(bins.max())),
    )
    nodes = []
    for start in range(0, len(tree_ids), batch_size):
        batch = slice(start, start + batch_size)
        trees = grow(
            bins, tally.counts[batch], tally.sums[batch].astype(float), *limits
        )
        tree, node = np.nonzero(trees.count)
        columns = {name: values[tree, node] for name, values in vars(trees).items()}
        nodes.append(pa.table({"tree": tree_ids[batch][tree], "node": node, **columns}))
    return pa.concat_tables(nodes)


def _bootstrap_counts(
    row_hashes: np.ndarray, trees: np.ndarray, seed: int
) -> np.ndarray:
    """Return how many times each row appears in the bootstrap sample of each given tree."""
    multipliers = np.random.PCG64(seed).random_raw(trees.max() + 1) | np.uint64(1)
    # Multiply-shift hashing derives 16 random bits per tree from each row hash.
    bits = multipliers[trees, None] * row_hashes.view(np.uint64) >> np.uint64(48)
    return _POISSON_TABLE.take(bits.view(np.int64)).astype(np.int64)


def _build_poisson_table() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps 16 uniform bits to a Poisson(1) count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


_POISSON_TABLE = _build_poisson_table()
