"""A forest of arbitrarily large Merkle trees that persists only every ``stride``-th level.

A node is a row of ``tree``, ``tree_size`` (leaf count), ``position`` (zero-based within its level)
and ``digest``. While a level has more than one node, each group of ``fan_out`` consecutive nodes,
including a final partial group, gets a parent: the SHA-256 of their concatenated hex digests.

The nodes under one node of the next stored level form a *subtree*. Its size is bounded, so it fits
in a single row regardless of tree size. All computation happens within that row: intermediate
levels are recomputed from the stored ones, used to extract sibling digests, and then discarded.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    call_function,
    collect_list,
    concat,
    flatten,
    floor,
    inline,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fareledger.functions.columns import ColumnOrName, col, alias_columns, make_struct

# One step per level, from leaf to root, holding the sibling digests on either side of the node.
PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"
NODE_COLUMNS = ["tree", "tree_size", "position", "digest"]

_MAX_SUBTREE_NODES = 4096


@dataclass(frozen=True)
class TreeShape:
    """The branching factor (``fan_out``) and the interval between stored levels (``stride``)."""

    fan_out: int = 16
    stride: int = 2

    def __post_init__(self) -> None:
        if (
            self.fan_out < 2
            or self.stride < 1
            or self.subtree_nodes > _MAX_SUBTREE_NODES
        ):
            raise ValueError(
                f"a subtree must have from 2 to {_MAX_SUBTREE_NODES} stored nodes"
            )

    @property
    def subtree_nodes(self) -> int:
        """The number of stored nodes under one node of the next stored level."""
        return self.fan_out**self.stride

    def tiers_over(self, num_leaves: int) -> int:
        """Return the number of stored levels a tree needs above its leaves."""
        return (
            0
            if num_leaves <= 1
            else 1 + self.tiers_over(-(-num_leaves // self.subtree_nodes))
        )


@dataclass(frozen=True)
class Forest:
    """The stored levels, leaves first. A shorter tree's root is repeated in the higher levels."""

    tiers: Sequence[DataFrame]
    shape: TreeShape

    @classmethod
    def grown(
        cls,
        leaves: DataFrame,
        max_leaves: int,
        shape: TreeShape,
        persist_level: Callable[[int, DataFrame], DataFrame],
    ) -> "Forest":
        """Build the trees bottom-up. ``persist_level`` stores a level's nodes and returns them."""
        tiers = [persist_level(0, leaves)]
        for tier in range(shape.tiers_over(max_leaves)):
            subtrees = _build_subtrees(tiers[-1].select(NODE_COLUMNS), tier, shape)
            subtree_roots = subtrees.withColumn(
                "digest", F.col(f"_level{shape.stride}")[0]
            )
            tiers.append(
                persist_level(
                    (tier + 1) * shape.stride, subtree_roots.select(NODE_COLUMNS)
                )
            )
        return cls(tiers, shape)

    def roots(self) -> DataFrame:
        """Return the root node of each tree."""
        return self.tiers[-1]

    def proofs(self, roots: DataFrame, leaves: DataFrame | None = None) -> DataFrame:
        """Return each leaf with its inclusion ``proof``, extended by its root's own proof.

        ``roots`` has one row per ``tree`` with a ``proof``; its other columns are passed through
        unchanged. ``leaves`` may be the stored leaves with extra columns. Data shared by the leaves
        of a subtree is shuffled once per subtree, and per-leaf proofs are never shuffled.
        """
        passthrough_cols = [
            name for name in roots.columns if name not in ("tree", "proof")
        ]
        tiers = [self.tiers[0] if leaves is None else leaves, *self.tiers[1:-1]]
        proofs_df = roots.withColumn("position", lit(0).cast("long"))
        for tier, nodes in reversed(list(enumerate(tiers))):
            parent_proofs = proofs_df.select(
                "tree", "position", "proof", *passthrough_cols
            )
            subtrees = _build_subtrees(nodes, tier, self.shape).join(
                parent_proofs, ["tree", "position"]
            )
            proofs_df = subtrees.select(
                "tree", *passthrough_cols, inline(_attach_proofs(tier, self.shape))
            )
        return proofs_df


def compute_root_from_proof(digest: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the root from a leaf digest and its proof. Returns null for a null digest."""

    def hash_parent(node: Column, step: Column) -> Column:
        before, after = (array_join(step[side], "") for side in ("before", "after"))
        return sha2(concat(before, node, after), 256)

    return aggregate(proof, col(digest), hash_parent)


def sibling_digests(proof: ColumnOrName) -> Column:
    """Flatten a proof into its sibling digests, ordered by level and then left to right."""
    return flatten(transform(proof, lambda step: concat(step["before"], step["after"])))


def _build_subtrees(nodes: DataFrame, tier: int, shape: TreeShape) -> DataFrame:
    """Return one row per subtree, with its sorted ``_nodes`` and the digests at each level."""
    payload_cols = [
        name for name in nodes.columns if name not in ("tree", "tree_size", "position")
    ]
    parent_position = call_function("div", F.col("position"), lit(shape.subtree_nodes))
    subtrees = nodes.groupBy("tree", "tree_size", parent_position.alias("_parent")).agg(
        sort_array(collect_list(struct("position", *payload_cols))).alias("_nodes")
    )
    subtrees = subtrees.select(
        "*", *alias_columns(position="_parent", _level0="_nodes.digest")
    )
    for level in range(shape.stride):
        child_digests = F.col(f"_level{level}")
        parent_digests = when(
            _is_below_root(tier, level, shape),
            _compute_parent_digests(child_digests, shape.fan_out),
        )
        subtrees = subtrees.withColumn(
            f"_level{level + 1}", parent_digests.otherwise(child_digests)
        )
    return subtrees


def _compute_parent_digests(digests: Column, fan_out: int) -> Column:
    starts = sequence(lit(1), size(digests), lit(fan_out))
    groups = transform(
        starts, lambda start: array_join(F.slice(digests, start, fan_out), "")
    )
    return transform(groups, lambda group: sha2(group, 256))


def _is_below_root(tier: int, level: int, shape: TreeShape) -> Column:
    """Check whether the row's tree has more than one node ``level`` levels above ``tier``."""
    return F.col("tree_size") > shape.fan_out ** (tier * shape.stride + level)


def _attach_proofs(tier: int, shape: TreeShape) -> Column:
    """Attach a proof to each node: its steps within the subtree, then the subtree's proof."""

    def build_step(node_index: Column, level: int) -> Column:
        digests = F.col(f"_level{level}")
        ancestor_index = floor(node_index / shape.fan_out**level).cast("int")
        num_before = ancestor_index % shape.fan_out
        siblings = make_struct(
            before=F.slice(digests, ancestor_index - num_before + 1, num_before),
            after=F.slice(digests, ancestor_index + 2, shape.fan_out - 1 - num_before),
        )
        return when(_is_below_root(tier, level, shape), siblings)

    def with_proof(node: Column, index: Column) -> Column:
        steps = array_compact(
            array(*[build_step(index, level) for level in range(shape.stride)])
        )
        return node.withField("proof", concat(steps, "proof"))

    return transform("_nodes", with_proof)
