"""Document fingerprints: a Merkle tree over sections and paragraphs, with sentences as leaves.

Every node is ``struct<hash, chars, parts>``, and its SHA-256 hash covers its children's hashes.
Equal roots imply equal texts, and edits are located by descending into mismatched branches. A
paragraph is a line. A section ends at a blank line or at a content-defined paragraph boundary, so
inserting a paragraph changes its own section without shifting the others. Long sentences are split
into multiple leaves in the same way, using content-defined chunking at word boundaries.

Null text is treated as empty and yields a root with no children. Texts are never truncated. Rows
are processed independently, regardless of id or duplicates. Empty input yields an empty result,
and extra columns are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_join,
    array_position,
    array_prepend,
    array_union,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fareledger.functions.columns import alias_columns, make_struct
from fareledger.llm.corpus import evaluate_once, doc_id, text_or_empty

# All patterns keep trailing delimiters, so concatenating the leaves reproduces the full text.
_PARAGRAPH_PATTERN = r"[^\n]*+\n[\r\n]*+|[^\n]++"
_SENTENCE_PATTERN = r"[^.!?]*+[.!?]++\s*+|[^.!?]++"
# Many scripts from the Thai Unicode block onward omit spaces, so each character counts as a word.
_WORD_PATTERN = r"[\x21-\u0DFF]++\s*+|[^\x21-\u0DFF]"

_PARAGRAPHS_PER_SECTION = 8
_LONG_SENTENCE_CHARS = 256
_WORDS_PER_LEAF = 12
_LEVELS_BELOW_ROOT = 3


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree for a non-null text and return its root node."""
    sections = _group_into_runs(
        _extract_matches(text, _PARAGRAPH_PATTERN), _is_section_end
    )
    return _branch("document", transform(sections, _build_section_node))


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return 1 if the roots match, otherwise the Jaccard similarity of the leaf hashes."""
    leaf_hashes, other_leaf_hashes = (
        _level(root, _LEVELS_BELOW_ROOT)["hash"] for root in (tree, other)
    )
    jaccard = size(array_intersect(leaf_hashes, other_leaf_hashes)) / size(
        array_union(leaf_hashes, other_leaf_hashes)
    )
    return when(tree["hash"] == other["hash"], 1.0).otherwise(jaccard)


def find_first_difference(
    tree: Column, other: Column, depth: int = _LEVELS_BELOW_ROOT
) -> Column:
    """Return the code point offset of the first mismatched leaf, or null if the roots match.

    Only the first mismatched branch is traversed at each level.
    """
    if depth == 0:
        return lit(0)

    def find_in_child(index: Column) -> Column:
        preceding_lengths = F.slice(tree["parts"]["chars"], 1, index)
        offset = aggregate(preceding_lengths, lit(0), lambda acc, x: acc + x)
        child, other_child = (get(node["parts"], index) for node in (tree, other))
        return offset + coalesce(
            find_first_difference(child, other_child, depth - 1), lit(0)
        )

    hash_matches = zip_with(
        tree["parts"]["hash"], other["parts"]["hash"], lambda a, b: a.eqNullSafe(b)
    )
    mismatch_index = (array_position(hash_matches, False) - 1).cast("int")
    return when(
        tree["hash"] != other["hash"], evaluate_once(mismatch_index, find_in_child)
    )


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, fingerprint, tree)`` for each row; the fingerprint is the root hash."""
    trees = docs.select(
        *alias_columns(doc_id=doc_id(), tree=build_merkle_tree(text_or_empty()))
    )
    return trees.select("doc_id", col("tree.hash").alias("fingerprint"), "tree")


def with_comparisons(df: DataFrame, *other_cols: str) -> DataFrame:
    """Compare ``text`` with other text columns of the same row.

    Adds or replaces ``fingerprint`` and, for each other column, ``<other>_fingerprint``,
    ``near_<other>`` (its similarity to ``text``) and ``<other>_differs_from``.
    """

    def compare_trees(trees: Column) -> Column:
        results = {"fingerprint": trees["text"]["hash"]}
        for other in other_cols:
            results[f"{other}_fingerprint"] = trees[other]["hash"]
            results[f"near_{other}"] = tree_similarity(trees["text"], trees[other])
            results[f"{other}_differs_from"] = find_first_difference(
                trees["text"], trees[other]
            )
        return make_struct(**results)

    trees = make_struct(
        **{
            name: build_merkle_tree(text_or_empty(name))
            for name in ("text", *other_cols)
        }
    )
    compared = df.withColumn("fingerprint", evaluate_once(trees, compare_trees))
    result_cols = compared.schema["fingerprint"].dataType.names
    return compared.withColumns(
        {name: compared["fingerprint"][name] for name in result_cols}
    )


def find_changed_spans(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(doc_id, fingerprint, start, end)`` for each sentence added or changed in ``new``.

    Both arguments come from ``compute_fingerprints``. At each level, only nodes missing from the
    old version are expanded. Offsets are code points in the new text, and ``end`` is exclusive. A
    document with no old version or a null id is treated as entirely new. Duplicate rows count once.
    Swap the arguments to locate deletions.
    """
    nodes = new.dropDuplicates(["doc_id", "fingerprint"]).select(
        "doc_id", "fingerprint", *alias_columns(node="tree", start=lit(0).cast("long"))
    )
    for depth in range(_LEVELS_BELOW_ROOT + 1):
        old_hashes = old.select(
            "doc_id", explode(_level(col("tree"), depth)["hash"]).alias("hash")
        )
        nodes = (_explode_children(nodes) if depth else nodes).withColumn(
            "hash", col("node.hash")
        )
        nodes = nodes.join(old_hashes, ["doc_id", "hash"], "left_anti")
    end = col("start") + col("node.chars")
    return nodes.select("doc_id", "fingerprint", "start", end.alias("end"))


def _explode_children(nodes: DataFrame) -> DataFrame:
    """Explode each node into its children and compute their start offsets."""
    parent_keys = ["doc_id", "fingerprint", "start"]
    children = nodes.select(
        *parent_keys, posexplode("node.parts").alias("place", "node")
    )
    cumulative_chars = F.sum("node.chars").over(
        Window.partitionBy(*parent_keys).orderBy("place")
    )
    return children.withColumn(
        "start", col("start") + cumulative_chars - col("node.chars")
    )


def _level(root: Column, depth: int) -> Column:
    nodes = array(root)
    for _ in range(depth):
        nodes = flatten(nodes["parts"])
    return nodes


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _is_section_end(paragraph: Column) -> Column:
    before_blank_line = paragraph.endswith("\n\n") | paragraph.endswith("\n\r\n")
    return before_blank_line | (xxhash64(paragraph) % _PARAGRAPHS_PER_SECTION == 0)


def _group_into_runs(items: Column, is_run_end: Callable[[Column], Column]) -> Column:
    """Split an array into consecutive runs, ending one after each item matching ``is_run_end``."""

    def split_runs(elements: Column) -> Column:
        def get_run_end(element: Column, index: Column) -> Column:
            return when(is_run_end(element) | (index == size(elements) - 1), index + 1)

        def slice_runs(ends: Column) -> Column:
            starts = F.slice(array_prepend(ends, 0), 1, size(ends))
            return zip_with(
                starts,
                ends,
                lambda start, end: F.slice(elements, start + 1, end - start),
            )

        return evaluate_once(
            array_compact(transform(elements, get_run_end)), slice_runs
        )

    return evaluate_once(items, split_runs)


def _build_section_node(paragraphs: Column) -> Column:
    return _branch("section", transform(paragraphs, _build_paragraph_node))


def _build_paragraph_node(text: Column) -> Column:
    leaves = flatten(
        transform(_extract_matches(text, _SENTENCE_PATTERN), _split_long_sentence)
    )
    return _branch("paragraph", transform(leaves, _build_sentence_node))


def _split_long_sentence(sentence: Column) -> Column:
    runs = _group_into_runs(
        _extract_matches(sentence, _WORD_PATTERN),
        lambda word: xxhash64(word) % _WORDS_PER_LEAF == 0,
    )
    chunks = transform(runs, lambda words: array_join(words, ""))
    return when(length(sentence) > _LONG_SENTENCE_CHARS, chunks).otherwise(
        array(sentence)
    )


def _build_sentence_node(text: Column) -> Column:
    return make_struct(hash=_hash_node("sentence", text), chars=length(text))


def _branch(level: str, children: Column) -> Column:
    def build_node(children: Column) -> Column:
        chars = aggregate(children["chars"], lit(0), lambda acc, x: acc + x)
        return make_struct(
            hash=_hash_node(level, children["hash"]), chars=chars, parts=children
        )

    return evaluate_once(children, build_node)


def _hash_node(level: str, content: Column) -> Column:
    """Hash the content with a level prefix, so leaf text cannot collide with an internal node."""
    return sha2(concat_ws(":", lit(level), content), 256)
