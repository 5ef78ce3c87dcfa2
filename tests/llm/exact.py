"""Reference tokenization, shingling and similarity for testing the vectorised implementations."""

import re


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = [word.lower() for word in words(text)]
    starts = range(max(len(tokens) - width + 1, 1))
    return {tuple(tokens[start : start + width]) for start in starts}


def jaccard_similarity(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def compute_clusters_and_degrees(
    texts: list[str | None], threshold: float = 0.8
) -> list[tuple[int, int]]:
    """Compare all pairs and return (lowest index in its cluster, degree) for each text."""
    shingle_sets = [set(map(hash, shingles(text))) for text in texts]
    adjacency = [[] for _ in shingle_sets]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            min_size, max_size = sorted([len(left), len(right)])
            if (
                min_size / max_size >= threshold
                and jaccard_similarity(left, right) >= threshold
            ):
                adjacency[i].append(j)
                adjacency[j].append(i)
    cluster_ids = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = root
                stack += adjacency[node]
    return [
        (cluster_ids[node], len(neighbours))
        for node, neighbours in enumerate(adjacency)
    ]
