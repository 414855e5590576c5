"""Serialisation of rows into compressed blocks for shuffling between cells.

Blocks take about half the space of shuffling individual rows, and let a task deserialise only a few at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

BLOCK_SCHEMA = "cell long, sender long, content binary"
# Sentinel sender id for rows that do not originate from a cell.
OUTSIDE = -1


class CellBlock(NamedTuple):
    cell: int
    sender: int
    content: pa.Buffer

    def open(self) -> pa.Table:
        return pq.ParquetFile(pa.BufferReader(self.content)).read(use_threads=False)


def serialize_block(cell: int, sender: int, rows: pa.Table) -> pa.Table:
    """Serialise ``rows`` as compressed Parquet in a single-row table matching ``BLOCK_SCHEMA``."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return pa.table(
        {
            "cell": [int(cell)],
            "sender": [int(sender)],
            "content": [sink.getvalue().to_pybytes()],
        }
    )


def iter_blocks(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[CellBlock]:
    for batch in batches:
        for cell, sender, content in zip(
            batch["cell"], batch["sender"], batch["content"]
        ):
            yield CellBlock(cell.as_py(), sender.as_py(), content.as_buffer())


def read_blocks(blocks: Iterable[CellBlock]) -> pa.Table:
    return pa.concat_tables(map(CellBlock.open, blocks)).combine_chunks()


def rebatch(tables: Iterable[pa.Table], batch_size: int) -> Iterator[pa.Table]:
    """Yield the input rows in batches of up to ``batch_size``, preserving order."""
    buffer, row_count = [], 0
    for table in tables:
        buffer.append(table)
        row_count += len(table)
        while row_count >= batch_size:
            rows = pa.concat_tables(buffer)
            buffer = [rows.slice(batch_size)]
            row_count = row_count - batch_size
            yield rows.slice(0, batch_size).combine_chunks()
    if row_count:
        yield pa.concat_tables(buffer).combine_chunks()


def deserialize_blocks(
    blocks_df: DataFrame, columns: list[str], schema: str
) -> DataFrame:
    """Expand blocks into rows with the given ``columns``, described by ``schema``, plus the destination ``cell``."""

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            rows = block.open().select(columns)
            yield from rows.append_column(
                "cell", pa.array(np.full(len(rows), block.cell))
            ).to_batches()

    return blocks_df.mapInArrow(deserialize, f"{schema}, cell long")
