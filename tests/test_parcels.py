import pyarrow as pa

from oddsift.operators.parcels import rebatch, serialize_block, iter_blocks


def test_block_round_trip_preserves_cell_sender_and_rows():
    table = pa.table({"id": ["é", "", None], "x": [0.1, 5e-324, float("inf")]})
    (block,) = iter_blocks([serialize_block(3, 7, table)])
    assert (block.cell, block.sender, block.open()) == (3, 7, table)


def test_rebatch_merges_small_tables_and_splits_large_ones():
    table = pa.table({"id": range(11)})
    batches = rebatch(
        [table.slice(0, 1), table.slice(1, 0), table.slice(1, 9), table.slice(10)], 4
    )
    assert [batch["id"].to_pylist() for batch in batches] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9, 10],
    ]
