"""CSV records of files of any size, read by many tasks at once.

Spark cuts a text file into blocks at line ends, but a quoted text may hold
line breaks and even run over the end of a block.  So a first pass finds out,
for both cases, whether a block that begins inside or outside a quoted text ends
inside one.  With the true start of every block known, a second pass puts the
lines together to records.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveil.session import ship_package

#: Records that a task hands over at once.
ROWS = 10_000


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a line ends inside a quoted text, if it begins inside one or not."""
    if not inside:
        if line.startswith('"'):
            at = 1
        else:
            at = line.find(',"') + 2
            if at == 1:
                return False
    else:
        at = 0
    while True:
        at = line.find('"', at)
        if at < 0:
            return True
        if line.startswith('""', at):
            at += 2
            continue
        at = line.find(',"', at) + 2
        if at == 1:
            return False


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], str | None]]:
    for batch in batches:
        yield from zip(zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True), batch["value"].to_pylist(), strict=True)


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For a block that begins outside or inside a text, whether it ends inside
    one; and whether a text that is open at its start ends in it."""
    ends: dict[tuple[str, int], tuple[bool, bool, bool]] = {}
    for block, line in _lines(batches):
        outside, inside, closes = ends.get(block, (False, True, False))
        if line is not None:
            outside, inside = ends_inside(line, outside), ends_inside(line, inside)
        ends[block] = outside, inside, closes or not inside
    if ends:
        yield pa.RecordBatch.from_pylist([{"file": f, "start": s, "outside": o, "inside": i, "closes": c} for (f, s), (o, i, c) in ends.items()])


def read_records(spark: SparkSession, files: Sequence[str], line_end: str = "\n") -> DataFrame:
    """``(file, value)``: the raw text of every record after each file's header.

    Empty lines are no records.  Only a few numbers for each block of a file
    reach the driver.
    """
    ship_package(spark)
    lines = spark.read.text(list(files), lineSep=line_end).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    quoted = lines.withColumn("value", F.when(F.contains("value", F.lit('"')), F.col("value")))
    ends = quoted.mapInArrow(_block_ends, "file string, start long, outside boolean, inside boolean, closes boolean").collect()

    # Blocks that begin inside a text, with the block where its record begins.
    begun: dict[tuple[str, int], int] = {}
    file, first, broken_up = None, None, False
    for end in sorted(ends, key=lambda e: (e.file, e.start)):
        if end.file != file:
            file, first = end.file, None
        if first is None:
            first = end.start if end.outside else None
        else:
            begun[end.file, end.start] = first
            if end.closes:
                first = end.start if end.inside else None
        broken_up |= first is not None

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[str, int, int | None, str]] = []
        block, record, parts, inside, header = None, None, [], False, False

        def rows() -> pa.RecordBatch:
            columns = zip(*found, strict=True) if found else ([], [], [], [])
            types = (pa.string(), pa.int64(), pa.int64(), pa.string())
            made = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["file", "start", "record", "value"])
            found.clear()
            return made

        for here, line in _lines(batches):
            if here != block:
                if parts:
                    found.append((*block, block[1] if record is None else record, line_end.join(parts)))
                block, record, parts = here, begun.get(here), []
                inside, header = record is not None, here[1] == 0
            parts.append(line)
            if '"' in line:
                inside = ends_inside(line, inside)
            if inside:
                continue
            value = line_end.join(parts).removesuffix("\r")
            if header and value:
                header = False
            elif value or record is not None:
                found.append((*block, record, value))
            record, parts = None, []
            if len(found) >= ROWS:
                yield rows()
        if parts:
            found.append((*block, block[1] if record is None else record, line_end.join(parts)))
        yield rows()

    records = lines.mapInArrow(put_together, "file string, start long, record long, value string")
    whole = records.where("record is null").select("file", "value")
    if not broken_up:
        return whole
    pieces = F.sort_array(F.collect_list(F.struct("start", "value")))
    rest = records.where("record is not null").groupBy("file", "record").agg(pieces.alias("pieces"))
    return whole.union(rest.select("file", F.array_join(F.col("pieces.value"), line_end)))
