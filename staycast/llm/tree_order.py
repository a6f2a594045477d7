"""Compute the depth-first order of any forest using joins and aggregations with at most one block of data per key.

An Euler tour enters and exits every node once, and each step's predecessor can be derived from the node's parent,
siblings and children. Pointer jumping over these predecessors counts the nodes entered so far. It first runs within
blocks of consecutive steps, which resolves most trees. Only the steps where a tour leaves a block then need pointer
jumping by joins, which takes a logarithmic number of passes regardless of tree depth or width.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from staycast.llm.expressions import make_struct
from staycast.operators.ordering import add_row_numbers
from staycast.runtime import materialize

STEPS_PER_BLOCK = 4096


def with_depth_first_order(
    nodes: DataFrame, block_size: int = STEPS_PER_BLOCK
) -> DataFrame:
    """Add `position` (zero-based per `group`) and `depth` (0 for a root) to rows of `group`, `node` and `parent`.

    `node` must be unique, and `parent` must be null or another node in the group. Roots and siblings are ordered by
    `node`. The result does not depend on `block_size`.
    """
    numbered = materialize(
        add_row_numbers(materialize(nodes), [], ["group", "parent", "node"], "serial")
    )
    steps = materialize(_jump_pointers_within_blocks(_walk(numbered), block_size))
    targets = steps.selectExpr("previous AS step").dropna().distinct()
    boundary_steps = materialize(steps.join(targets, "step", "semi"))
    for _ in range(boundary_steps.count().bit_length()):
        if boundary_steps.filter("previous IS NOT NULL").isEmpty():
            break
        boundary_steps = materialize(_jump_pointers(boundary_steps, boundary_steps))
    entry_steps = _jump_pointers(steps.filter("step % 2 = 0"), boundary_steps)
    positions = entry_steps.selectExpr(
        "step DIV 2 AS serial", "entered - 1 AS position", "open - 1 AS depth"
    )
    return numbered.join(positions, "serial").drop("serial")


def _walk(nodes: DataFrame) -> DataFrame:
    """Build the Euler tour, in which step 2n enters the node with `serial` n and step 2n + 1 exits it.

    Siblings must have consecutive serials.
    """
    child_ranges = nodes.groupBy("group", col("parent").alias("node")).agg(
        F.min("serial").alias("eldest"), F.max("serial").alias("youngest")
    )
    parents = child_ranges.join(
        nodes.select("group", "node", "serial"), ["group", "node"], "left"
    )
    # A first child's entry follows its parent's entry, and a parent's exit follows its last child's exit.
    # Every other step follows step - 1.
    links = parents.selectExpr(
        "stack(2, 2 * eldest, 2 * serial, 2 * serial + 1, 2 * youngest + 1) AS (step, previous)"
    )
    links = links.filter("step IS NOT NULL").withColumn("turns", lit(True))
    steps = nodes.selectExpr("explode(array(2 * serial, 2 * serial + 1)) AS step")
    return steps.join(links, "step", "left").selectExpr(
        "step",
        "IF(turns, previous, step - 1) AS previous",
        "1 - step % 2 AS entered",
        "1 - 2 * (step % 2) AS open",
    )


def _jump_pointers_within_blocks(steps: DataFrame, block_size: int) -> DataFrame:
    """Apply pointer jumping until each step reaches the start of its tour or points into another block."""

    def jump_block(block: Column, _: Column) -> Column:
        def jump_step(current: Column) -> Column:
            # Step numbers are contiguous, so a pointer maps directly to an index in the block.
            index = current["previous"] - block[0]["step"]
            predecessor = get(block, index.cast("int"))
            sums = {
                name: current[name] + predecessor[name] for name in ("entered", "open")
            }
            merged = make_struct(
                step=current["step"], previous=predecessor["previous"], **sums
            )
            return when(
                current["previous"].isNotNull() & index.between(0, block_size - 1),
                merged,
            ).otherwise(current)

        return transform(block, jump_step)

    sorted_steps = sort_array(
        collect_list(struct("step", "previous", "entered", "open"))
    )
    blocks = steps.groupBy(expr(f"step DIV {block_size}")).agg(
        sorted_steps.alias("steps")
    )
    passes = array_repeat(lit(0), (block_size - 1).bit_length())
    return blocks.select(inline(aggregate(passes, col("steps"), jump_block)))


def _jump_pointers(steps: DataFrame, predecessors: DataFrame) -> DataFrame:
    """Run one pointer-jumping pass, in which each step adds its predecessor's sums and inherits its pointer."""
    # Steps with a null pointer get a unique, non-matching join key to avoid skewing them all into one task.
    join_condition = expr("coalesce(own.previous, -1 - own.step) = earlier.step")
    return (
        steps.alias("own").join(predecessors.alias("earlier"), join_condition, "left")
    ).selectExpr(
        "own.step",
        "earlier.previous",
        "own.entered + coalesce(earlier.entered, 0) AS entered",
        "own.open + coalesce(earlier.open, 0) AS open",
    )
