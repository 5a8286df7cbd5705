"""Brute-force Python reference implementations of logic SQL cannot express, for small inputs."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

LONG_STOP_WORDS = set(
    "and are but for from have not out that the they this was with you".split()
)


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def tokens(text):
    return re.findall("[a-z0-9]+", (text or "").lower())


def terms(text):
    return [
        token
        for token in tokens(text)
        if len(token) > 2 and token not in LONG_STOP_WORDS
    ]


def collection_of(path):
    parts = path.split("/")
    return parts[1] if parts[0] == "input" and len(parts) > 2 else None


def documents(data_dir):
    """Return the term counts for each document."""
    term_counts_by_doc = defaultdict(Counter)
    for record in read(data_dir, "doc_records"):
        if record["doc_id"] is not None:
            term_counts_by_doc[record["doc_id"]].update(terms(record["text"]))
    return term_counts_by_doc


def document_frequencies(term_counts_by_doc):
    return Counter(term for counts in term_counts_by_doc.values() for term in counts)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, prev_row[j] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    diff_idx = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return (
        a[diff_idx + 1 :] in (b[diff_idx + 1 :], b[diff_idx:])
        or a[diff_idx:] == b[diff_idx + 1 :]
    )


def components(edges):
    """Return the connected components as a set of frozensets."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def page_rank(weights):
    """Compute PageRank on undirected {(a, b): weight} edges, using 300 power iterations to converge."""
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: index for index, node in enumerate(nodes)}
    edges = np.array([[node_index[a], node_index[b]] for a, b in weights])
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    weight = np.tile(np.array(list(weights.values()), float), 2)
    transition_probs = weight / np.bincount(source, weight)[source]
    scores = np.ones(len(nodes))
    for _ in range(300):
        scores = 0.15 + 0.85 * np.bincount(target, transition_probs * scores[source])
    return dict(zip(nodes, scores))
