"""In-memory, pure-Python reference implementation of the Merkle manifest."""

from hashlib import sha256
from itertools import groupby

from fareledger.llm.manifest import DEFAULT_FIELDS


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    fields = [row[field] for field in DEFAULT_FIELDS]
    return digest(
        *["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields]
    )


def tree(nodes, fan_out):
    """Return the root hash and each node's proof: its left and right siblings at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, position in zip(proofs, positions):
            group, offset = groups[position // fan_out], position % fan_out
            proof.append((group[:offset], group[offset + 1 :]))
        nodes, positions = [digest(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def compute_root_from_proof(node, proof):
    for left_siblings, right_siblings in proof:
        node = digest(*left_siblings, node, *right_siblings)
    return node


def build_merkle_proofs(rows, fan_out=16):
    """Yield ``(row, subroot, root, proof)`` for each row."""

    def sort_key(row):
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["source"])
    ]
    subtrees = [tree([leaf(row) for row in group], fan_out) for group in source_groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fan_out)
    for group, (subroot, leaf_proofs), subroot_proof in zip(
        source_groups, subtrees, subroot_proofs
    ):
        for row, leaf_proof in zip(group, leaf_proofs):
            yield row, subroot, root, leaf_proof + subroot_proof
