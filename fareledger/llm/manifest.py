"""Merkle manifest for a dataset: one root hash over all rows, with an inclusion proof for each.

Each row is a leaf. The leaves of a source, sorted by id, form a tree whose root is the source's
*subroot*. The subroots, sorted by source, form the tree that yields the manifest *root*. Only every
few levels are persisted, and proofs recompute the rest (see ``merkle_forest``). Texts are hashed
map-side and never shuffled. Large sources are distributed across tasks, and the number of sources
is unbounded.

Null and empty fields hash differently, and texts are never truncated. The null source sorts first,
as do null ids within a source. Rows with the same id are ordered by leaf digest, and each duplicate
row gets its own leaf. An empty table has no root and no proofs. Columns not listed in ``fields``
are not hashed.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    sha2,
    struct,
)

from fareledger.functions.columns import is_true, alias_columns, make_struct
from fareledger.llm.corpus import doc_id
from fareledger.llm.merkle_forest import (
    NODE_COLUMNS,
    PROOF_SCHEMA,
    Forest,
    TreeShape,
    compute_root_from_proof,
)
from fareledger.operators.scale.joins import broadcast_if_small, join_many_to_one
from fareledger.operators.scale.ordering import with_range_partitioned_rank
from fareledger.sources.folders import Folder
from fareledger.sources.scratch import new_scratch_path, staged

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_METADATA_FILE = "manifest.json"
_OF_ROWS, _OF_SOURCES = "rows", "sources"


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Return the SHA-256 of the concatenated fields, each as ``<bytes>:<value>`` (``-`` if null)."""
    values = [col(field).cast("string") for field in fields]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(field, lit("-")) for field in length_prefixed]), 256)


@dataclass(frozen=True)
class Manifest:
    """Stored levels of the per-source trees (``of_rows``) and the top tree (``of_sources``)."""

    root: str | None
    fields: Sequence[str]
    of_rows: Forest
    of_sources: Forest

    def subroots(self) -> DataFrame:
        """Return each ``source`` with its ``subroot``, the ``root`` and the ``proof`` between them."""
        root_df = self.of_sources.roots().select(
            "tree", *alias_columns(root="digest", proof=array().cast(PROOF_SCHEMA))
        )
        proofs_df = self.of_sources.proofs(root_df)
        return proofs_df.select(
            "source", col("digest").alias("subroot"), "root", "proof"
        )

    def proofs(self) -> DataFrame:
        """Return ``(doc_id, source, leaf, subroot, root, proof)`` for each manifest row."""
        return self._proofs(self.of_rows.tiers[0])

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return :meth:`proofs` plus ``folded_root``, recomputed from ``docs``, and ``verified``.

        If a manifest row is missing from ``docs``, its root is recomputed from the unlisted row with
        the same id (ties go to the lowest leaf digest). If there is none, ``folded_root`` is null.
        """
        manifest_leaves = self.of_rows.tiers[0].withColumn("id", struct("doc_id"))
        actual_leaves = staged(
            _build_leaves(docs, self.fields).select("doc_id", "digest").distinct()
        )
        actual_digests = actual_leaves.select(
            "digest", col("digest").alias("intact")
        ).distinct()
        modified = self._unlisted(actual_leaves).groupBy(struct("doc_id").alias("id"))
        modified = modified.agg(F.min("digest").alias("altered"))
        joined = join_many_to_one(manifest_leaves, actual_digests, "digest", "left")
        joined = join_many_to_one(joined, modified, "id", "left")
        leaves = joined.select(
            *NODE_COLUMNS, "doc_id", coalesce("intact", "altered").alias("shown")
        )
        proofs_df = self._proofs(
            leaves, compute_root_from_proof("shown", "proof").alias("folded_root")
        )
        return proofs_df.withColumn(
            "verified", is_true(col("folded_root") == col("root"))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, leaf)`` for rows added or modified since the manifest was built."""
        unlisted_leaves = self._unlisted(_build_leaves(docs, self.fields))
        return unlisted_leaves.select("doc_id", col("digest").alias("leaf"))

    def _unlisted(self, leaves: DataFrame) -> DataFrame:
        manifest_digests = self.of_rows.tiers[0].select("digest").distinct()
        return join_many_to_one(leaves, manifest_digests, "digest", "left_anti")

    def _proofs(self, leaves: DataFrame, *extra_cols: Column) -> DataFrame:
        subroots_df = (
            self.subroots().withColumn("tree", struct("source")).drop("source")
        )
        return self.of_rows.proofs(subroots_df, leaves).select(
            "doc_id",
            "tree.source",
            *alias_columns(leaf="digest"),
            "subroot",
            "root",
            "proof",
            *extra_cols,
        )


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    fields: Sequence[str] = DEFAULT_FIELDS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build a manifest in a new folder. It cannot be opened until the write completes."""
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "manifest")

    def persist_level(forest_name: str, level: int, nodes: DataFrame) -> DataFrame:
        nodes.write.parquet(_level_path(folder, forest_name, level))
        return spark.read.schema(nodes.schema).parquet(
            _level_path(folder, forest_name, level)
        )

    def build_forest(
        forest_name: str, leaves: DataFrame, order_by: Sequence[str]
    ) -> Forest:
        tree_sizes = staged(leaves.groupBy("tree").agg(count("*").alias("tree_size")))
        (max_leaves,) = tree_sizes.agg(F.max("tree_size")).first()
        ranked = with_range_partitioned_rank(leaves, ["tree"], order_by, "position")
        indexed = ranked.withColumn("position", col("position") - 1)
        nodes = join_many_to_one(indexed, broadcast_if_small(tree_sizes), "tree")
        return Forest.grown(
            nodes, max_leaves or 0, shape, partial(persist_level, forest_name)
        )

    row_forest = build_forest(
        _OF_ROWS, staged(_build_leaves(docs, fields)), ["doc_id", "digest"]
    )
    subroots = row_forest.roots().select("tree.source", "digest", lit(0).alias("tree"))
    source_forest = build_forest(_OF_SOURCES, staged(subroots), ["source"])

    root_row = source_forest.roots().first()
    manifest = Manifest(
        root_row["digest"] if root_row else None,
        list(fields),
        row_forest,
        source_forest,
    )
    metadata = {
        "root": manifest.root,
        "fields": manifest.fields,
        "shape": asdict(shape),
        "tiers": {
            _OF_ROWS: len(row_forest.tiers),
            _OF_SOURCES: len(source_forest.tiers),
        },
    }
    Folder(spark, folder).publish(_METADATA_FILE, json.dumps(metadata))
    return manifest


def open_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a manifest written by :func:`build_manifest`."""
    metadata = json.loads(Folder(spark, folder).read(_METADATA_FILE))
    shape = TreeShape(**metadata["shape"])

    def load_forest(name: str) -> Forest:
        levels = [tier * shape.stride for tier in range(metadata["tiers"][name])]
        return Forest(
            [spark.read.parquet(_level_path(folder, name, level)) for level in levels],
            shape,
        )

    forests = load_forest(_OF_ROWS), load_forest(_OF_SOURCES)
    return Manifest(metadata["root"], metadata["fields"], *forests)


def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build one leaf per row, wrapping the source in a struct to make the join key null-safe."""
    tree_key = make_struct(source=col("source").cast("string"))
    return docs.select(
        *alias_columns(tree=tree_key, doc_id=doc_id(), digest=leaf_digest(fields))
    )


def _level_path(folder: str, forest_name: str, level: int) -> str:
    return f"{folder}/{forest_name}/level-{level}"
