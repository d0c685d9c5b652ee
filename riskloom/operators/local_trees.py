"""Boosted trees fitted inside one task, for searches that need many small fits.

Spark ML runs several jobs per boosting round, which takes the same time for a
thousand rows as for millions.  A parameter search fits hundreds of models on
a bounded sample, so here each fit is one task and the search one Spark job.
Trees grow level by level on binned features, with logistic loss.
"""

from __future__ import annotations

import numpy as np

BINS = 32
_JOINT_BINS = 256, BINS  # of columns that are summed up together, for nodes of many and of few rows
_SCORED_ROWS = 8192  # scored together, so that they stay in a core's cache
_SHRINK = 1.0  # added to a leaf's second derivative


def bin_edges(values: np.ndarray) -> list[np.ndarray]:
    """Quantiles of every column's known values."""
    known = [column[~np.isnan(column)] for column in values.T]
    return [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1], method="lower")) if len(c) else c for c in known]


def bin_features(values: np.ndarray, edges: list[np.ndarray] | None = None) -> np.ndarray:
    """Bins of every column, by its own quantiles or given edges; missing values go to the last bin."""
    binned = np.full(values.shape, BINS - 1, dtype=np.uint8)
    for j, (column, found) in enumerate(zip(values.T, bin_edges(values) if edges is None else edges)):
        known = ~np.isnan(column)
        binned[known, j] = np.minimum(np.searchsorted(found, column[known], side="left"), BINS - 2)
    return binned


def _join_columns(columns: np.ndarray, widths: np.ndarray, most: int) -> list[tuple]:
    """Columns joined into ones of at most ``most`` bins: the joint bins, and by feature which lie up to each of its bins.

    Most features have two or three values, so a few joint columns hold them
    all, and rows are summed up once for each of these.
    """
    groups: list[list[int]] = []
    for feature in np.argsort(-widths, kind="stable").tolist():
        room = (g for g in groups if widths[g].prod() * widths[feature] <= most)
        group = next(room, None)
        if group is None:
            groups.append([feature])
        else:
            group.append(feature)
    joined = []
    for group in groups:
        bins = np.ravel_multi_index(columns[group].astype(np.int64), widths[group])
        parts = np.unravel_index(np.arange(widths[group].prod()), widths[group])
        up_to = {f: (part[:, None] <= np.arange(widths[f])).astype(float) for f, part in zip(group, parts)}
        joined.append((bins, up_to))
    return joined


def _grow(columns, widths, joined, grad, hess, rows, features, params, levels: list) -> np.ndarray:
    """Add one tree; returns its value for every row, those outside the sample too.

    ``columns`` holds the bins by feature, ``widths`` their numbers, and
    ``joined`` the joint columns by their most bins.  ``levels`` receives the tree's nodes:
    value, feature (-1 in a leaf), last bin to the left, and left child.

    Only the smaller child of each split is summed up; the other one's sums
    are what is left of their parent's.  Derivatives are rounded to multiples
    of a power of two that keep all these sums exact.
    """
    size = columns.shape[1]
    unit = 2.0 ** (len(rows).bit_length() - 52)
    grad, hess = np.round(grad / unit) * unit, np.round(hess / unit) * unit
    value = np.zeros(size)
    inside = np.zeros(size, dtype=bool)
    inside[rows] = True
    open_rows, node = np.arange(size), np.zeros(size, dtype=np.int64)
    # The candidate splits of a node: each feature's bins up to its highest, side by side.
    widths = widths[features]
    ends = np.cumsum(widths)
    owner = np.repeat(features, widths)
    last_bin = np.arange(ends[-1]) - np.repeat(ends - widths, widths)
    places = {f: np.arange(end - width, end) for f, width, end in zip(features.tolist(), widths, ends)}
    summed: dict[int, list] = {most: [] for most in joined}
    for most, parts in joined.items():
        for bins, up_to in parts:
            if found := [f for f in up_to if f in places]:
                summed[most].append((bins, np.hstack([up_to[f] for f in found]), np.concatenate([places[f] for f in found])))

    def sums(used: np.ndarray, at: np.ndarray, groups: int) -> np.ndarray:
        """Both derivatives and the number of rows left of every candidate split, for groups of rows."""
        found = np.empty((3, groups, ends[-1]))
        weights = grad[used], hess[used], None
        for bins, up_to, place in summed[next((n for n in joined if n * groups <= len(used)), BINS)]:
            where = at * len(up_to) + bins.take(used, mode="clip")
            for target, weight in zip(found, weights):
                target[:, place] = np.bincount(where, weight, groups * len(up_to)).reshape(groups, -1) @ up_to
        return found

    used = np.flatnonzero(inside)
    left = sums(used, node[: len(used)], 1)
    total = left[:, :, ends[0] - 1]
    for depth in range(params["max_depth"] + 1):
        values = -total[0] / (total[1] + _SHRINK)
        value[open_rows] = values.take(node, mode="clip")
        leaves = np.full(len(values), -1)
        levels.append((values, leaves, leaves, leaves))
        if depth == params["max_depth"]:
            break
        if depth:
            first = 2 * np.arange(len(smaller))
            counted = np.zeros(len(values), dtype=bool)
            counted[first + smaller] = True
            chosen = np.flatnonzero(inside.take(open_rows, mode="clip") & counted.take(node, mode="clip"))
            part = sums(open_rows.take(chosen, mode="clip"), node.take(chosen, mode="clip") >> 1, len(smaller))
            left = np.empty((3, len(values), ends[-1]))
            left[:, first + smaller] = part
            left[:, first + 1 - smaller] = parents - part
        (g, h, n), (all_g, all_h, all_n) = left, total[:, :, None]
        gain = g**2 / (h + _SHRINK) + (all_g - g) ** 2 / (all_h - h + _SHRINK) - all_g**2 / (all_h + _SHRINK)
        least = params["min_child_weight"]
        gain = np.where((n >= least) & (all_n - n >= least), gain / 2, -np.inf)
        best = gain.argmax(axis=1)
        split = gain[np.arange(len(best)), best] > max(params["gamma"], 1e-9)
        if not split.any():
            break
        going = np.flatnonzero(split.take(node, mode="clip"))
        open_rows, node = open_rows.take(going, mode="clip"), node.take(going, mode="clip")
        number = np.cumsum(split) - 1
        levels[-1] = (values, np.where(split, owner[best], -1), last_bin[best], 2 * number)
        feature, cut = owner[best].take(node, mode="clip"), last_bin[best].take(node, mode="clip")
        node = 2 * number.take(node, mode="clip") + (columns.take(feature * size + open_rows, mode="clip") > cut)
        parents, taken = left[:, split], left[:, split, best[split]]
        total = np.stack([taken, total[:, split] - taken], axis=2).reshape(3, -1)
        smaller = (total[2, 1::2] < total[2, ::2]).astype(np.int64)  # 1 where the right child has fewer rows
    return value


def boosted_scores(
    binned: np.ndarray, label: np.ndarray, train: np.ndarray, params: dict, seed: int, trees: list | None = None
) -> np.ndarray:
    """Raw scores of all rows by a model fitted on the ``train`` rows; ``trees`` receives the model's trees."""
    rng = np.random.default_rng(seed)
    rows, columns = np.flatnonzero(train), np.ascontiguousarray(binned.T)
    rate = np.clip(label[rows].mean(), 1e-6, 1 - 1e-6)
    score = np.full(len(binned), np.log(rate / (1 - rate)))
    widths = columns.max(axis=1, initial=0).astype(np.int64) + 1
    joined = {most: _join_columns(columns, widths, most) for most in _JOINT_BINS}
    for _ in range(params["rounds"]):
        chance = 1 / (1 + np.exp(-score))
        drawn = rng.permutation(rows)[: max(1, round(params["subsample"] * len(rows)))]
        features = np.sort(rng.permutation(len(columns))[: max(1, round(params["colsample_bytree"] * len(columns)))])
        levels: list = []
        score += params["eta"] * _grow(columns, widths, joined, chance - label, chance * (1 - chance), drawn, features, params, levels)
        if trees is not None:
            trees.append(levels)
    return score


def fitted_trees(binned: np.ndarray, label: np.ndarray, params: dict, seed: int) -> list:
    """The trees of a model fitted on all given rows."""
    trees: list = []
    boosted_scores(binned, label, np.ones(len(label), dtype=bool), params, seed, trees)
    return trees


def tree_scores(trees: list, eta: float, binned: np.ndarray) -> np.ndarray:
    """Scores of any rows by fitted trees, less the constant that all rows of a model share."""
    tables = [_node_table(levels) for levels in trees]
    score = np.zeros(len(binned))
    for start in range(0, len(binned), _SCORED_ROWS):
        part = binned[start : start + _SCORED_ROWS]
        bins, first = part.ravel(), np.arange(len(part)) * part.shape[1]
        at, low, cuts = np.empty_like(first), np.empty(len(part), part.dtype), np.empty(len(part), np.uint8)
        for value, feature, cut, child, depth in tables:
            node, following = np.zeros_like(first), np.empty_like(first)
            for _ in range(depth):
                feature.take(node, out=at, mode="clip")
                at += first
                bins.take(at, out=low, mode="clip")
                cut.take(node, out=cuts, mode="clip")
                child.take(node, out=following, mode="clip")
                node = np.add(following, low > cuts, out=node)
            score[start : start + len(part)] += eta * value.take(node, mode="clip")
    return score


def _node_table(levels: list) -> tuple:
    """A tree's nodes of all levels in one table, and its depth; a leaf leads to itself."""
    value, feature, cut, child = (np.concatenate(column) for column in zip(*levels))
    sizes = [len(level[0]) for level in levels]
    child = child + np.repeat(np.cumsum(sizes), sizes)
    leaf = feature < 0
    return value, np.where(leaf, 0, feature), np.where(leaf, 255, cut).astype(np.uint8), np.where(leaf, np.arange(len(leaf)), child), len(levels) - 1


def auc(score: np.ndarray, label: np.ndarray) -> float | None:
    """Area under the ROC curve, ties counting half; none if a class is missing."""
    positives = int(label.sum())
    negatives = len(label) - positives
    if not positives or not negatives:
        return None
    _, group, size = np.unique(score, return_inverse=True, return_counts=True)
    rank = (np.cumsum(size) - (size - 1) / 2)[group]
    return float((rank[label > 0].sum() - positives * (positives + 1) / 2) / (positives * negatives))
