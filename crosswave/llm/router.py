"""Learn a partitioning of a vector space from a sample (Dong et al., 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A softmax classifier
is then trained on the partition labels, so it can assign any vector to a partition and rank partitions for any query.
The process can be repeated within each partition to add a second level.
"""

from dataclasses import dataclass

import numpy as np

GRAPH_NEIGHBOURS = 10
MIN_PARTITION_ROWS = 32
SMOOTHING_STEPS = 30
SWAP_PASSES = 10
TRAINING_STEPS = 100
LEARNING_RATE = 0.5
ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class Classifier:
    """A linear classifier over unit vectors. `weights` has one column per partition, with biases in the last row."""

    weights: np.ndarray

    @classmethod
    def single(cls, dim: int) -> "Classifier":
        """Create a trivial classifier with a single partition."""
        return cls(np.zeros((dim + 1, 1), np.float32))

    @property
    def parts(self) -> int:
        """The number of partitions."""
        return self.weights.shape[1]

    def log_probabilities(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the log probability of each partition, with one row per input vector."""
        logits = unit_vectors @ self.weights[:-1] + self.weights[-1]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Router:
    """A two-level classifier, with one child in `below` for each partition of `top`.

    The children's partitions are the cells, which are numbered consecutively.
    """

    top: Classifier
    below: list[Classifier]

    @property
    def width(self) -> int:
        """The number of input dimensions."""
        return len(self.top.weights) - 1

    @property
    def cells(self) -> int:
        """The number of cells."""
        return sum(classifier.parts for classifier in self.below)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable cell of its most probable top-level partition."""
        normalized = _l2_normalize(vectors)
        labels = self.top.log_probabilities(normalized).argmax(axis=1)
        cells = np.zeros(len(vectors), int)
        offset = 0
        for label, classifier in enumerate(self.below):
            cells[labels == label] = offset + classifier.log_probabilities(
                normalized[labels == label]
            ).argmax(axis=1)
            offset += classifier.parts
        return cells

    def likeliest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the `count` most probable cells for each vector, in descending order of probability."""
        top_cells = []
        for chunk in np.array_split(
            _l2_normalize(vectors), 1 + len(vectors) // ROWS_PER_CHUNK
        ):
            branches = zip(self.top.log_probabilities(chunk).T, self.below)
            joint = np.hstack(
                [
                    log_prior[:, None] + child.log_probabilities(chunk)
                    for log_prior, child in branches
                ]
            )
            top_cells.append(
                np.argsort(-joint, axis=1, kind="stable")[:, :count].astype(np.int32)
            )
        return np.concatenate(top_cells)


def fit_partition_classifier(sample: np.ndarray, num_partitions: int) -> Classifier:
    """Split the sample into `num_partitions` balanced partitions (fewer if it is small) and fit a classifier."""
    num_partitions = min(num_partitions, len(sample) // MIN_PARTITION_ROWS)
    if num_partitions < 2:
        return Classifier.single(sample.shape[1])
    points = _l2_normalize(sample)
    graph = build_knn_graph(points, GRAPH_NEIGHBOURS)
    labels = partition_graph(points, graph, num_partitions)
    # Use soft labels averaged over each point's neighbourhood, since a query needs the partitions of its neighbours.
    return _fit_softmax(
        points,
        np.eye(num_partitions, dtype=np.float32)[
            np.column_stack([labels, labels[graph]])
        ].mean(axis=1),
    )


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of each point's `k` nearest neighbours by inner product, excluding itself."""
    neighbours = []
    for chunk in np.array_split(
        np.arange(len(points)), 1 + len(points) // ROWS_PER_CHUNK
    ):
        scores = points[chunk] @ points.T
        scores[np.arange(len(chunk)), chunk] = -np.inf
        neighbours.append(np.argpartition(scores, -k, axis=1)[:, -k:].copy())
    return np.concatenate(neighbours)


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign each node a partition by recursive bisection. `graph` is an adjacency list with one row per node."""
    edges = np.stack([np.arange(len(graph)).repeat(graph.shape[1]), graph.ravel()])
    return _partition_recursively(
        points, np.hstack([edges, edges[::-1]]), num_partitions
    )


def _partition_recursively(
    points: np.ndarray, edges: np.ndarray, num_partitions: int
) -> np.ndarray:
    labels = np.zeros(len(points), int)
    if num_partitions > 1:
        num_lower = num_partitions // 2
        is_upper = _bisect(points, edges, len(points) * num_lower // num_partitions)
        for mask, offset, count in (
            (~is_upper, 0, num_lower),
            (is_upper, num_lower, num_partitions - num_lower),
        ):
            subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
            labels[mask] = offset + _partition_recursively(
                points[mask], subgraph_edges, count
            )
    return labels


def _bisect(points: np.ndarray, edges: np.ndarray, lower_size: int) -> np.ndarray:
    """Bisect the graph and return a mask of the upper side, leaving exactly `lower_size` nodes on the lower side.

    The projection onto the first principal component is smoothed along the edges to approximate the spectral cut.
    Pairs of nodes are then swapped between the sides as long as that reduces the edge cut.
    """
    source, target = edges
    degrees = np.bincount(source, minlength=len(points))
    centred = points - points.mean(axis=0)
    projection = centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    for _ in range(SMOOTHING_STEPS):
        projection = (
            projection + np.bincount(source, projection[target], len(points))
        ) / (degrees + 1)
    is_upper = projection.argsort(kind="stable").argsort() >= lower_size

    for _ in range(SWAP_PASSES):
        is_cut = is_upper[source] != is_upper[target]
        gains = 2 * np.bincount(source[is_cut], minlength=len(points)) - degrees
        by_gain = np.argsort(-gains, kind="stable")
        pairs = np.stack(
            [by_gain[~is_upper[by_gain]], by_gain[is_upper[by_gain]][:lower_size]]
        )
        swapped = is_upper.copy()
        swapped[pairs[:, gains[pairs].sum(axis=0) > 0]] ^= True
        if (swapped[source] != swapped[target]).sum() >= is_cut.sum():
            break
        is_upper = swapped
    return is_upper


def _fit_softmax(points: np.ndarray, labels: np.ndarray) -> Classifier:
    """Fit a softmax classifier by minimising cross-entropy with Adam."""
    inputs = np.column_stack(
        [points, np.full(len(points), points.shape[1] ** -0.5, np.float32)]
    )
    weights, moment1, moment2 = np.zeros(
        (3, inputs.shape[1], labels.shape[1]), np.float32
    )
    for step in range(1, TRAINING_STEPS + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = (
            inputs.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - labels)
            / len(inputs)
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        weights = weights - LEARNING_RATE * moment1 / (1 - 0.9**step) / (
            np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8
        )
    return Classifier(np.vstack([weights[:-1], weights[-1] * inputs[0, -1]]))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)
