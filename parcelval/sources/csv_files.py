"""Checking and reading CSV files of any size with many tasks, although cells hold line breaks.

A task that gets lines from the middle of a file cannot know whether they begin inside quoting.

1. The lines are stored as stretches, each with its reading from both states.
2. A window over these small readings, in each file's order, gives every stretch its true state.
3. The few records that cross a border are sewn together. Now every piece begins with a record.
4. A second window finds each file's header and verdict, and numbers the records.

After that any task can cut any piece into cells. The middle of a stretch, which holds no part of a
torn record by any reading, has a column of its own, and is not read again until then.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelval.operators.joins import lookup_join
from parcelval.sources.csv_bytes import SCAN_RESULT_DDL, CsvScan
from parcelval.sources.workspace import materialize

STRETCH_BYTES = 2**20

_BARE_CR_PATTERN = re.compile(rb"\r(?!\n)")
# ``readings`` are from outside and inside quoting, first with lone returns as text, then as ends.
_CHUNK_DDL = f"""
    path string, split long, number long, size long, head binary, middle binary, tail binary,
    invalid_at long, return_first boolean, readings array<{SCAN_RESULT_DDL}>"""
_CHUNK_PARTS = ("head", "middle", "tail")
_ERROR_OFFSET_COLUMNS = ("invalid_at", "unclosed_at")


@dataclass(frozen=True)
class CsvFiles:
    """Files whose bytes have been stored and checked, and the ``names`` wanted from them."""

    names: tuple[str, ...]
    _texts: DataFrame
    _pieces: DataFrame

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        names: Sequence[str],
        required: Sequence[str],
        returns_end_lines: bool = False,
    ) -> CsvFiles:
        """Read ``lines`` once. Each has a ``path``, a ``split`` and ``text`` that ends in LF.

        The lines of a split follow each other in one partition, and a file's splits are numbered
        in rising order from 0. A lone carriage return outside quoting ends a line if
        ``returns_end_lines`` says so or if the file's first line ends in one; otherwise it is text.
        """
        declared = StructType.fromDDL(_CHUNK_DDL)
        schema, names = to_arrow_schema(declared), tuple(names)
        stretches = lines.mapInArrow(
            lambda batches: _split_into_chunks(batches, names, schema), declared
        )
        key = concat_ws(" ", "split", "number", "path")
        stretches = materialize(stretches.withColumn("piece", key), large_rows=True)
        texts = stretches.select("piece", concat(*_CHUNK_PARTS).alias("text"))
        edges = stretches.select("piece", "size", concat("head", "tail").alias("edges"))

        placed = materialize(
            _resolve_quote_state(stretches.drop(*_CHUNK_PARTS), returns_end_lines)
        )
        seams = _reassemble_boundary_records(
            edges, placed, names, schema.field("readings").type.value_type
        )
        bodies = placed.withColumn("start", col("offset") + col("reading.first"))
        pieces = bodies.unionByName(seams, allowMissingColumns=True)
        return cls(
            names, texts, materialize(_with_validation_results(pieces, names, required))
        )

    def verdicts(self) -> DataFrame:
        """For each ``path``, its ``status``, the wanted ``names`` that it has, and its size.

        The status is the first that applies of ``invalid_utf8``, ``unclosed_quote``,
        ``missing_columns``, ``malformed`` and ``ok``. ``damage_offset`` counts the bytes before an
        invalid sequence or the unclosed quote, ``long_record`` numbers the first record with more
        fields than the header, and ``records`` includes the header.
        """
        facts = "path", "status", "names", "damage_offset", "long_record", "records"
        return self._pieces.where("offset = 0").select(*facts)

    def cells(self, *carried: Column | str) -> DataFrame:
        """The text under each name in the records of the files that are ``ok``.

        ``row_no`` counts a file's records from 1, and ``carried`` is computed from its verdict.
        """
        fit = self._pieces.where("status = 'ok' AND reading.records > 0")
        bodies = lookup_join(self._texts, fit.drop("text"), "piece", "inner")
        pieces = bodies.unionByName(fit.where("text IS NOT NULL"))
        whole = expr(
            "substring(text, int(reading.first) + 1, int(reading.last - reading.first))"
        )
        schema = StructType([*pieces.select(*carried).schema]).add("row_no", "long")
        for name in self.names:
            schema.add(name, "string")
        inputs = pieces.select(
            *carried, whole.alias("text"), "returns", "places", "earlier"
        )
        columns = schema.names
        return inputs.mapInArrow(
            lambda batches: _extract_fields(batches, columns), schema
        )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], names: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    previous, number = None, 0
    for batch in batches:
        described = []
        for origin, text in _iter_line_runs(batch):
            start = 0
            while start < len(text):
                end = text.find(b"\n", start + STRETCH_BYTES - 1) + 1 or len(text)
                opens_file = origin["split"] == 0 and origin != previous
                facts = _scan_chunk(text[start:end], names, opens_file)
                described.append(origin | {"number": number} | facts)
                start, previous, number = end, origin, number + 1
        yield pa.RecordBatch.from_pylist(described, schema)


def _iter_line_runs(batch: pa.RecordBatch) -> Iterator[tuple[dict, bytes]]:
    """The ``path`` and ``split`` of each run of lines, and its text."""
    origins = batch.select(["path", "split"])
    changes = pc.or_(
        *(pc.not_equal(column[1:], column[:-1]) for column in origins.columns)
    )
    lines = batch["text"].cast(pa.large_binary())
    _, offsets, text = lines.buffers()
    offsets = np.frombuffer(offsets, np.int64)[lines.offset :]
    for start, end in pairwise(
        [0, *(1 + pc.indices_nonzero(changes).to_numpy()), len(batch)]
    ):
        origin = origins.slice(start, 1).to_pylist()[0]
        yield origin, text[offsets[start] : offsets[end]].to_pybytes()


def _scan_chunk(text: bytes, names: Sequence[str], opens_file: bool) -> dict:
    def scans(returns_end_lines: bool) -> list[CsvScan]:
        states = (False,) if opens_file else (False, True)
        return [CsvScan(text, returns_end_lines, quoted) for quoted in states]

    def both_readings(own: list[CsvScan]) -> list[dict]:
        readings = [scan.reading(names) for scan in own]
        return [readings[0], readings[-1]]

    try:
        text.decode()
        invalid_at = None
    except UnicodeDecodeError as error:
        invalid_at = error.start
    with_returns = scans(True)
    as_ends = both_readings(with_returns)
    as_text = both_readings(scans(False)) if _BARE_CR_PATTERN.search(text) else as_ends
    readings = as_text + as_ends
    start = max(reading["first"] for reading in readings)
    end = max(start, min(reading["last"] for reading in readings))
    return {
        "size": len(text),
        "head": text[:start],
        "middle": text[start:end],
        "tail": text[end:],
        "invalid_at": invalid_at,
        # A later stretch can hold the end of the first line only if it begins inside quoting.
        "return_first": with_returns[-1].first_break_is_return(),
        "readings": readings,
    }


def _file_windows(*order: str) -> tuple[WindowSpec, WindowSpec]:
    """The earlier pieces of a file, and all of them. A terabyte has about a million."""
    in_order = Window.partitionBy("path").orderBy(*order)
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    return in_order.rowsBetween(first, -1), in_order.rowsBetween(first, last)


def _resolve_quote_state(stretches: DataFrame, returns_end_lines: bool) -> DataFrame:
    """Compose the transitions. A stretch keeps the state, flips it, or sets it whatever it was."""
    before, whole = _file_windows("split", "number")
    returns = lit(returns_end_lines) | F.first("return_first", True).over(
        whole
    ).eqNullSafe(True)
    from_outside, from_inside = (
        expr(f"readings[2 * int(returns) + {i}]") for i in (0, 1)
    )
    sets = from_outside["ends_quoted"] == from_inside["ends_quoted"]
    flips_when_set = zeroifnull(F.max(when(sets, col("flips"))).over(before))
    quoted = (col("flips") - flips_when_set) % 2 == 1
    offset = col("offset")
    unfinished = col("reading.ends_quoted")
    begins_record = when(
        col("reading.last") < col("size"), offset + col("reading.last")
    )
    last_opening = F.max(offset + col("reading.opened_at")).over(whole)
    return (
        stretches.withColumn("returns", returns)
        .withColumn("offset", zeroifnull(F.sum("size").over(before)))
        .withColumn("flips", count_if(from_outside["ends_quoted"]).over(before))
        .withColumn("reading", when(quoted, from_inside).otherwise(from_outside))
        .select(
            *("piece", "path", "returns", "offset", "reading"),
            F.max(begins_record).over(before).alias("begun_at"),
            F.min(offset + col("invalid_at")).over(whole).alias("invalid_at"),
            when(F.last(unfinished).over(whole), last_opening).alias("unclosed_at"),
        )
    )


def _reassemble_boundary_records(
    edges: DataFrame, placed: DataFrame, names: Sequence[str], reading_type: pa.DataType
) -> DataFrame:
    """Each record of an undamaged file that lies in several stretches, as a piece of its own."""

    def read(texts: pa.Array, returns: pa.Array) -> pa.Array:
        scans = map(CsvScan, texts.to_pylist(), returns.to_pylist())
        return pa.array([scan.reading(names) for scan in scans], reading_type)

    torn = placed.where(isnull(coalesce(*_ERROR_OFFSET_COLUMNS)))
    torn = torn.where("reading.first > 0 OR reading.ends_quoted")
    ends = """stack(2, begun_at, substring(edges, 1, int(reading.first)), offset + reading.last,
        substring(edges, int(length(edges) - (size - reading.last)) + 1)) AS (start, part)"""
    parts = sort_array(collect_list(struct("offset", expr("string(part) AS part"))))
    return (
        lookup_join(edges, torn, "piece", "inner")
        .selectExpr("path", "returns", "offset", ends)
        .where("length(part) > 0")
        .groupBy("path", "returns", "start")
        .agg(array_join(parts["part"], "").cast("binary").alias("text"))
        .withColumn("piece", concat_ws(" ", lit("seam"), "start", "path"))
        .withColumn("reading", arrow_udf(read, SCAN_RESULT_DDL)("text", "returns"))
    )


def _with_validation_results(
    pieces: DataFrame, names: Sequence[str], required: Sequence[str]
) -> DataFrame:
    before, whole = _file_windows("start")
    header = F.first(when(col("reading.records") > 0, col("reading")), True).over(whole)
    wider = F.filter(
        "reading.widths", lambda x: x["fields"] > col("header.widths")[0]["fields"]
    )
    long_record = F.min(col("earlier") + get(wider, 0)["record"]).over(whole)
    found = F.filter(lit(list(names)), lambda _, i: isnotnull(col("header.places")[i]))
    status = (
        when(isnotnull("invalid_at"), "invalid_utf8")
        .when(isnotnull("unclosed_at"), "unclosed_quote")
        .when(size(array_except(lit(list(required)), "names")) > 0, "missing_columns")
        .when(isnotnull("long_record"), "malformed")
        .otherwise("ok")
    )
    return (
        pieces.withColumns(
            {name: F.max(name).over(whole) for name in _ERROR_OFFSET_COLUMNS}
        )
        .withColumns(
            {"header": header, "records": F.sum("reading.records").over(whole)}
        )
        .withColumn("earlier", zeroifnull(F.sum("reading.records").over(before)))
        .withColumns({"long_record": long_record, "names": found})
        .select(
            *(
                "piece",
                "path",
                "offset",
                "returns",
                "reading",
                "earlier",
                "header.places",
            ),
            *("text", "names", "long_record", "records"),
            status.alias("status"),
            coalesce(*_ERROR_OFFSET_COLUMNS).alias("damage_offset"),
        )
    )


def _extract_fields(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        carried, inputs = batch.columns[:-4], batch.columns[-4:]
        for row, piece in enumerate(zip(*inputs, strict=True)):
            text, returns, places, earlier = (value.as_py() for value in piece)
            cells = CsvScan(text, returns).columns(places)
            count = len(cells[0])
            repeated = [pa.repeat(column[row], count) for column in carried]
            records = pa.record_batch(
                [*repeated, earlier + np.arange(count), *cells], columns
            )
            yield records if earlier else records[1:]
