"""Neighbourhood aggregates and spatiotemporal connected regions on the map grid.

A node is a (date, pixel-grid cell) pair, packed into one integer that sorts by date, row and column.
"""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    shiftleft,
    shiftright,
    unix_date,
)

from embergrid.functions.geo import PIXEL_GRID
from embergrid.operators import union_find
from embergrid.operators.graphs import connected_components
from embergrid.operators.joins import lookup_join
from embergrid.schemas import LONG, build_schema
from embergrid.sources.workspace import materialize

_COLUMN_BITS = 15
_CELL_BITS = 29
_ROW_OFFSET = 90 * PIXEL_GRID
_COLUMN_OFFSET = 180 * PIXEL_GRID

# Block size in days, rows and columns. This bounds the number of nodes a task must hold in memory.
_BLOCK_BITS = 6
_BLOCK_SIZE = 1 << _BLOCK_BITS
_N_LONGITUDE_BLOCKS = 360 * PIXEL_GRID // _BLOCK_SIZE


def pack_node(date: Column, cell_y: Column, cell_x: Column) -> Column:
    """Pack a date and cell into a node ID. `cell_x` must already be wrapped in longitude."""
    day = shiftleft(unix_date(date).cast("long"), _CELL_BITS)
    return (
        day
        + shiftleft(cell_y.cast("long") + _ROW_OFFSET, _COLUMN_BITS)
        + cell_x
        + _COLUMN_OFFSET
    )


def unpack_node(node: str, date: str, cell_y: str, cell_x: str) -> list[Column]:
    """Unpack a node ID into its date, grid row and grid column, aliased to the given names."""
    day, row, column = _node_coordinates(node)
    return [
        date_from_unix_date(day.cast("int")).alias(date),
        (row - _ROW_OFFSET).cast("int").alias(cell_y),
        (column - _COLUMN_OFFSET).cast("int").alias(cell_x),
    ]


def node_date(node: Column | str) -> Column:
    """Extract the date from a node ID."""
    return date_from_unix_date(shiftright(node, _CELL_BITS).cast("int"))


def node_cell(node: str) -> Column:
    """Extract the date-independent cell ID from a node ID."""
    return col(node).bitwiseAND((1 << _CELL_BITS) - 1)


def with_neighbourhood(
    cells: DataFrame,
    cells_per_degree: int,
    aggregates: dict[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add aggregates over each cell's 3 x 3 neighbourhood, partitioned by `keys` and wrapping in longitude.

    Expects one row per cell. Each cell is replicated to the grid rows above and below, and a three-column window
    frame slides along each grid row. The grid width bounds the window partition. Needs one shuffle and no join.
    """
    west_edge = -180 * cells_per_degree
    grid_width = 360 * cells_per_degree
    wrapped_columns_sql = f"""CASE cell_x WHEN {west_edge} THEN array(cell_x, cell_x + {grid_width})
        WHEN {west_edge + grid_width - 1} THEN array(cell_x, cell_x - {grid_width}) ELSE array(cell_x) END"""
    window = Window.partitionBy("_row", *keys).orderBy("_column").rangeBetween(-1, 1)
    return (
        cells.withColumn("_row", expr("explode(array(cell_y - 1, cell_y, cell_y + 1))"))
        .withColumn("_column", explode(expr(wrapped_columns_sql)))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter("_row = cell_y AND _column = cell_x")
        .drop("_row", "_column")
    )


def label_regions(
    nodes: DataFrame, max_gap_days: int, known_region_col: str | None = None
) -> DataFrame:
    """Add `region`, the minimum node ID in the connected component of each row's `node`.

    Nodes are adjacent if they are at most one row, one column and `max_gap_days` apart. Nodes with the
    same value in `known_region_col`, which also holds node IDs, are connected as well. Aggregate the
    input first so that each node has only a few rows.

    Space and time are partitioned into blocks that overlap by the maximum edge length, so every edge lies
    within some block. Tasks label each block's local components, and only those that share a node in an overlap
    are passed to `connected_components`. The adjacency edges, up to 44 per node, are never shuffled.
    """
    local_labels = materialize(_label_within_blocks(nodes, max_gap_days))
    # A node belongs to at most eight blocks, and therefore to at most eight local components.
    overlaps = (
        local_labels.filter("in_overlap")
        .groupBy("node")
        .agg(collect_set("piece").alias("pieces"))
    )
    edges = overlaps.select(
        array_min("pieces").alias("a"), explode("pieces").alias("b")
    )
    if known_region_col:
        edges = edges.union(local_labels.select("piece", known_region_col))
    regions = connected_components(edges).withColumnRenamed("vertex", "piece")
    labelled = lookup_join(local_labels.filter("at_home"), regions, ["piece"], "left")
    return labelled.select(
        *nodes.columns, coalesce("component", "piece").alias("region")
    )


def _node_coordinates(node: str) -> tuple[Column, Column, Column]:
    return (
        shiftright(node, _CELL_BITS),
        shiftright(node_cell(node), _COLUMN_BITS),
        col(node).bitwiseAND((1 << _COLUMN_BITS) - 1),
    )


def _label_within_blocks(nodes: DataFrame, max_gap_days: int) -> DataFrame:
    """Label connected components within each block, returning one row per node and containing block.

    `piece` is the local component, `at_home` marks the node's primary block and `in_overlap` marks replicated nodes.
    """
    replicated = nodes
    offsets = []
    in_overlap = lit(False)
    for axis, index, max_gap in zip(
        ("_t", "_y", "_x"), _node_coordinates("node"), (max_gap_days, 1, 1), strict=True
    ):
        first_block = shiftright(index - max_gap, _BLOCK_BITS)
        primary_block = shiftright(index, _BLOCK_BITS)
        replicated = replicated.withColumn(
            axis, explode(sequence(first_block, primary_block))
        )
        offsets.append(index - col(axis) * _BLOCK_SIZE)
        in_overlap |= first_block != primary_block

    # Pad with an empty row and column beyond the overlap so neighbour offsets cannot wrap into the next row or day.
    stride = _BLOCK_SIZE + 2
    indexed = replicated.select(
        *nodes.columns,
        (greatest(*offsets) < _BLOCK_SIZE).alias("at_home"),
        in_overlap.alias("in_overlap"),
        expr(
            f"(_t * {_N_LONGITUDE_BLOCKS} + _y) * {_N_LONGITUDE_BLOCKS} + pmod(_x, {_N_LONGITUDE_BLOCKS})"
        ).alias("block"),
        ((offsets[0] * stride + offsets[1]) * stride + offsets[2]).alias("slot"),
    )
    neighbour_deltas = product(range(max_gap_days + 1), (-1, 0, 1), (-1, 0, 1))
    slot_offsets = [
        offset
        for days, dy, dx in neighbour_deltas
        if (offset := (days * stride + dy) * stride + dx) > 0
    ]
    label_partition = partial(
        union_find.label_blocks,
        steps=slot_offsets,
        slots=(_BLOCK_SIZE + 2 * max_gap_days + 1) * stride * stride,
    )
    output_schema = build_schema(indexed.drop("block", "slot").schema, piece=LONG)
    return (
        indexed.repartition("block")
        .sortWithinPartitions("block", "slot")
        .mapInArrow(label_partition, output_schema)
    )
