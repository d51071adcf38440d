"""Finding the faults of conversations, and mending each with the cheapest edits to its turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    btrim,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    expr,
    left,
    length,
    lit,
    md5,
    posexplode,
    right,
    rpad,
    sort_array,
    split,
    struct,
    substring,
    try_subtract,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from parcelval.llm.frames import stored, use_small_arrow_batches
from parcelval.llm.glr import (
    BLANK,
    DUPLICATE,
    END,
    ROOT,
    SOUND,
    TRUNCATED,
    RepairRules,
    GraphStructuredStack,
)
from parcelval.operators.joins import lookup_join
from parcelval.operators.partitions import get_shuffle_partition_count
from parcelval.operators.timeline import Timeline

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_DEFECT_FLAGS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
_PATTERN_CACHE_SIZE = 4096
_ROWS_PER_BATCH = 10_000
# A way through a segment, from one stack top to another. ``order`` ranks the audits of an entry.
_PATH_SUMMARY_FIELDS = ("entry", "exit", "cost", "order")
_EDIT_SCRIPT_FIELDS = [("audit", pa.string()), ("roles", pa.string())]
_REPAIR_PATHS_TYPE = pa.list_(
    pa.struct(
        [*((name, pa.int64()) for name in _PATH_SUMMARY_FIELDS), *_EDIT_SCRIPT_FIELDS]
    )
)


def repair_conversations(
    turns: DataFrame, rules: RepairRules = RepairRules(), segment_turns: int = 512
) -> RepairResult:
    """Work out how to make each conversation fit the grammar of ``rules``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows are taken by turn, nulls first,
    and equal turns by role and then text. A row's fault is the first that applies: it is blank, it
    is a duplicate of an earlier row's role and text, or it is truncated, which means that its last
    visible character is none of ``.!?``. Blank rows and duplicates must be deleted; any other can
    be kept, given another role or deleted, and empty turns can be inserted. The cheapest edits win,
    and among equally cheap ones those whose initials come first in the alphabet.

    Only a role's initial and a fault per turn reach the parser. A conversation of any length is
    parsed in segments of ``segment_turns`` side by side, each from every stack that it could begin
    with, and only the costs of these ways meet in one task. That size does not affect the result.

    A null role or text counts as empty, and texts may have any length. Repeated rows are
    duplicates. Rows without a ``conv_id`` are left out, other columns are ignored, and an empty
    table gives empty results.
    """
    use_small_arrow_batches(turns.sparkSession)
    placed = stored(_placed(turns))
    segments = _segments(
        placed, GraphStructuredStack(rules).neighbours(), segment_turns
    )
    parsed = segments.withColumn("ways", _find_repair_paths(rules, segment_turns))
    segments = stored(parsed.drop("initials", "faults"))
    outlines = arrays_zip(
        *[col("ways")[name].alias(name) for name in _PATH_SUMMARY_FIELDS]
    ).alias("ways")
    parts = sort_array(collect_list(struct("segment", outlines)))["ways"]
    routes = (
        segments.where((col("segment") > 0) | (col("size") == segment_turns))
        .groupBy("conv_id")
        .agg(parts.alias("parts"))
        .withColumn("route", arrow_udf(_select_paths_batch, "array<int>")("parts"))
        .select("conv_id", posexplode("route").alias("segment", "way"))
    )
    key = concat_ws(" ", "segment", "conv_id").alias("key")
    chosen = lookup_join(
        segments.select("*", key), stored(routes.select(key, "way")), "key"
    )
    way = col("ways")[zeroifnull("way")]
    return RepairResult(
        placed, chosen.withColumn("way", way).drop("ways"), rules, segment_turns
    )


@dataclass(frozen=True)
class RepairResult:
    """The result of ``repair_conversations``."""

    _placed: DataFrame
    _segments: DataFrame
    _rules: RepairRules
    _segment_turns: int

    def report(self) -> DataFrame:
        """For each ``conv_id``, what was wrong and the ``cost`` and ``audit`` of its repair.

        ``gaps`` counts the turn numbers missing between the least and the greatest, ``blank``,
        ``duplicate`` and ``truncated`` the faults, and ``illegal`` the neighbouring rows whose
        roles may not follow each other. The audit has a K, R, D or I for each edit.
        """
        missing = (
            try_subtract(F.max("last_turn"), F.min("first_turn")) - F.sum("numbers") + 1
        )
        audits = sort_array(collect_list(struct("segment", "way.audit")))
        return self._segments.groupBy("conv_id").agg(
            when(F.sum("numbers") > 0, missing).otherwise(0).alias("gaps"),
            *[F.sum(name).alias(name) for name in (*_DEFECT_FLAGS, "illegal")],
            F.sum("way.cost").alias("cost"),
            array_join(audits["audit"], "").alias("audit"),
        )

    def turns(self) -> DataFrame:
        """The repaired rows: ``conv_id``, ``step`` to order them by, ``edit``, ``role``, ``text``.

        ``turn`` is the number that a row had, and null for an inserted one.
        """
        earlier = length(F.replace(left("way.audit", "index"), lit("I")))
        named = [lit(x) for role in self._rules.given_roles for x in (role[0], role)]
        roles = create_map(*named)
        edits = posexplode(split("way.audit", ""))
        steps = (
            self._segments.select("*", edits.alias("index", "edit"))
            .where("edit != 'D'")
            .select(
                "conv_id",
                expr("shiftleft(segment, 32) + index AS step"),
                "edit",
                roles[expr("substring(way.roles, index + 1, 1)")].alias("given"),
                (col("segment") * self._segment_turns + earlier).alias("position"),
            )
        )
        is_new = col("edit") == "I"
        return steps.join(self._placed, ["conv_id", "position"], "left").select(
            *("conv_id", "step", "edit"),
            when(~is_new, col("turn")).alias("turn"),
            when(col("edit") == "K", col("role")).otherwise(col("given")).alias("role"),
            when(is_new, "").otherwise(col("text")).alias("text"),
        )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """For each ``conv_id``, the ``sha256`` of its ``role:text`` by ``step``, joined by line feeds.

    Such a digest cannot be computed in parts, so a conversation streams by without being held.
    """
    declared = turns.select("conv_id", lit("").alias("sha256")).schema
    schema = to_arrow_schema(declared)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for conv_id, own in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(own)[1])
            for _, line in own:
                digest.update(b"\n" + line)
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

    def in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = digests(batches)
        while some := list(islice(found, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(some, schema)

    return (
        turns.repartition(get_shuffle_partition_count(turns.sparkSession), "conv_id")
        .sortWithinPartitions("conv_id", "step")
        .selectExpr("conv_id", "binary(concat_ws(':', role, text)) AS line")
        .mapInArrow(in_batches, declared)
    )


def _placed(turns: DataFrame) -> DataFrame:
    """Each row with its ``position`` from 0, and with the role's initial and the turn before it."""
    rows = turns.select("conv_id", col("turn").cast("long"), "role", "text")
    rows = rows.where("conv_id IS NOT NULL").fillna("", ["role", "text"])
    # The borders of slices become constants of the plan, so they get only the beginning of a text.
    opened = rows.withColumn("opening", substring("text", 1, 64))
    timeline = Timeline.of(opened, ["conv_id"], ["turn", "role", "opening"])
    return (
        replace(timeline, order=("turn", "role", "text"))
        .with_column("initial", rpad("role", 1, " "))
        .with_previous("initial_before", col("initial"))
        .with_previous("turn_before", col("turn"))
        .with_rank("position")
        .rows.drop("opening", "slice")
    )


def _segments(
    placed: DataFrame, neighbours: list[str], segment_turns: int
) -> DataFrame:
    """For each run of a conversation's rows, their ``initials`` and ``faults`` and some counts."""
    said = concat_ws(" ", length("role"), length("text"), "conv_id", "role", "text")
    last = right(btrim("text", lit(_WHITE_SPACE)), lit(1))
    marked = placed.withColumns({"said": unhex(md5(said)), "last": last})
    rows = stored(marked.drop("role", "text"))
    firsts = rows.groupBy("said").agg(
        F.min("position").alias("first"), count("*").alias("n")
    )
    fault = (
        when(col("last") == "", BLANK)
        .when(col("position") > col("first"), DUPLICATE)
        .when(~col("last").isin(*".!?"), TRUNCATED)
        .otherwise(SOUND)
    )
    in_order = sort_array(collect_list(struct("position", "initial", "fault")))
    return (
        lookup_join(rows, stored(firsts.where("n > 1")), "said")
        .withColumn("fault", fault)
        .groupBy("conv_id", expr(f"position div {segment_turns}").alias("segment"))
        .agg(
            count("*").alias("size"),
            array_join(in_order["initial"], "").alias("initials"),
            array_join(in_order["fault"], "").alias("faults"),
            *[
                count_if(col("fault") == mark).alias(name)
                for name, mark in _DEFECT_FLAGS.items()
            ],
            count_if(~concat("initial_before", "initial").isin(neighbours)).alias(
                "illegal"
            ),
            expr("count_if(turn IS NOT NULL AND NOT turn <=> turn_before) AS numbers"),
            F.min("turn").alias("first_turn"),
            F.max("turn").alias("last_turn"),
        )
    )


def _find_repair_paths(rules: RepairRules, segment_turns: int) -> Column:
    """The best ways through a segment. The first leads from the very beginning to a proper end."""

    def parse(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        graph = GraphStructuredStack(rules)

        @lru_cache(_PATTERN_CACHE_SIZE)
        def ways(
            initials: str, faults: str, is_first: bool, is_last: bool
        ) -> list[tuple]:
            found = []
            for entry in [ROOT] if is_first else graph.tops:
                repairs = graph.repairs(entry, initials, faults)
                audits = sorted({audit for _, audit, _ in repairs.values()})
                found += [
                    (entry, top, cost, audits.index(audit), audit, roles)
                    for top, (cost, audit, roles) in sorted(repairs.items())
                    if top == END or not is_last
                ]
            return found

        for columns in batches:
            yield pa.array(
                [*map(ways, *(column.to_pylist() for column in columns))],
                _REPAIR_PATHS_TYPE,
            )

    ends = col("segment") == 0, col("size") < segment_turns
    return arrow_udf(parse, from_arrow_type(_REPAIR_PATHS_TYPE))(
        "initials", "faults", *ends
    )


def _select_paths_batch(conversations: pa.Array) -> pa.Array:
    return pa.array(
        [_select_paths(parts.values) for parts in conversations], pa.list_(pa.int32())
    )


def _select_paths(segments: pa.Array) -> list[int]:
    """Which way to take through each segment, worked out from the last one backwards."""
    onward, choices = {END: (0, 0)}, []
    for segment in reversed(segments):
        best: dict[int, tuple] = {}
        for index, way in enumerate(segment.as_py()):
            if rest := onward.get(way["exit"]):
                offer = (
                    way["cost"] + rest[0],
                    (way["order"], rest[1]),
                    index,
                    way["exit"],
                )
                best[way["entry"]] = min(offer, best.get(way["entry"], offer))
        orders = sorted({order for _, order, _, _ in best.values()})
        onward = {
            top: (cost, orders.index(order))
            for top, (cost, order, _, _) in best.items()
        }
        choices.append(best)
    route, top = [], ROOT
    for best in reversed(choices):
        *_, index, top = best[top]
        route.append(index)
    return route
