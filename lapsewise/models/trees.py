"""Boosted trees with logistic loss for row groups of bounded size. This module runs inside tasks.

MLlib cannot be called from a task, and spends several cluster jobs on every tree, which rules it out for
thousands of small segments. Here all of a task's groups grow their trees together, level by level, from
second-order histograms (Chen and Guestrin, 2016). A group's model depends on its own rows only: not on
their order, and not on the groups beside it.
"""

import io
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np

# Stands in for a missing number. It sorts below every real one, so a split can set it apart.
MISSING_SENTINEL = -1e30

# Gradients are multiples of 1 / _GRID, so that their sums are exact in any order.
_QUANTISATION_SCALE = 2.0**20
_MIN_GAIN = 1e-6
_SCORING_BATCH_SIZE = 128

# Settings in stored run metadata that change no fit here, with the values that they may have; None allows any.
_ACCEPTED_PARAM_VALUES = {
    "objective": ("binary:logistic",),
    "eval_metric": ("auc", "aucpr", "logloss"),
    "n_jobs": None,
}


@dataclass(frozen=True)
class BoostingParams:
    """The classifier's settings, under the names that stored run metadata uses."""

    n_estimators: int = 400
    max_depth: int = 4
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    min_child_weight: float = 1.0
    reg_lambda: float = 1.0
    max_bin: int = 64
    random_state: int = 42

    def __post_init__(self) -> None:
        positive = (
            self.n_estimators,
            self.learning_rate,
            self.reg_lambda,
            self.max_bin - 1,
        )
        shares = (self.subsample, self.colsample_bytree)
        if (
            min(positive) <= 0
            or not 1 <= self.max_depth <= 12
            or not 0 < min(shares) <= max(shares) <= 1
        ):
            raise ValueError(f"Boosting settings are out of range: {self}")

    @classmethod
    def of(cls, overrides: Mapping[str, Any] | None) -> "BoostingParams":
        """The defaults with single settings replaced. A setting that cannot be honoured is an error."""
        given = dict(overrides or {})
        for name, allowed in _ACCEPTED_PARAM_VALUES.items():
            if name in given and (allowed is None or given[name] in allowed):
                del given[name]
        if unsupported := {
            name: value for name, value in given.items() if name not in vars(cls())
        }:
            raise ValueError(f"These model settings are not supported: {unsupported}")
        return cls(**given)


class Booster(NamedTuple):
    """Complete binary trees. A node names a row of `tests`, and rows that pass go to its first child.

    A test is (input, low, high) and passes within those bounds. An unsplit node has a test that all pass.
    """

    tests: np.ndarray
    nodes: np.ndarray
    leaves: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        trees, inner = self.nodes.shape
        first_node = np.arange(trees) * inner
        first_leaf = np.arange(trees) * (inner + 1) - inner
        inputs, low, high = self.tests.T
        nodes = self.nodes.astype(np.intp)
        leaves = self.leaves.astype(np.float64)
        result = np.empty(len(x))
        for start in range(0, len(x), _SCORING_BATCH_SIZE):
            values = x[start : start + _SCORING_BATCH_SIZE, inputs.astype(np.intp)]
            steps = np.where((values >= low) & (values <= high), 1, 2).ravel()
            first_test = np.arange(len(values))[:, None] * len(inputs)
            node = np.zeros(trees, np.intp)
            for _ in range(inner.bit_length()):
                node = 2 * node + steps.take(first_test + nodes.take(first_node + node))
            result[start : start + _SCORING_BATCH_SIZE] = leaves.take(
                first_leaf + node
            ).sum(axis=1)
        return result

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        for array in self:
            np.save(buffer, array, allow_pickle=False)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Booster":
        buffer = io.BytesIO(content)
        return cls(*(np.load(buffer, allow_pickle=False) for _ in cls._fields))


class _Splits(NamedTuple):
    """Possible splits, as parallel arrays.

    A split of a `group` sends left the bins `first` to `last` of an `input`, which hold the values `low` to
    `high`: one category, or all numbers up to a quantile.
    """

    group: np.ndarray
    input: np.ndarray
    first: np.ndarray
    last: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def pick(self, which: np.ndarray) -> "_Splits":
        return _Splits(*(field[which] for field in self))


def fit_boosters_by_group(
    group: np.ndarray,
    x: np.ndarray,
    label: np.ndarray,
    weight: np.ndarray,
    numeric: int,
    params: BoostingParams,
) -> dict[int, Booster]:
    """Fit one booster for each group. The first `numeric` columns of `x` are numbers, the rest categories."""
    if not np.isin(label, (0, 1)).all():
        raise ValueError("Every label must be 0 or 1.")
    order = np.lexsort((weight, label, *x.T, group))
    ids, group = np.unique(group[order], return_inverse=True)
    x = x[order]
    label = label[order]
    weight = weight[order]

    bins, splits = _bin_inputs(group, x, numeric, params.max_bin)
    # Column sampling sees a number as one column and every category as its own, as one-hot encoding does.
    column_place = _offset_from_group_start(
        np.cumsum(splits.first == splits.last), splits.group
    )
    row_place = _offset_from_group_start(np.arange(len(group)), group)
    # A row's curvature is at most a quarter of its weight, so lighter sides can never be heavy enough.
    viable = (
        _min_child_weights(splits, bins, group, weight) >= 4 * params.min_child_weight
    ) | np.isinf(splits.high)
    splits = splits.pick(viable)
    column_place = column_place[viable]

    rate = np.clip(
        np.bincount(group, weight * label) / np.bincount(group, weight), 1e-6, 1 - 1e-6
    )
    base = np.log(rate / (1 - rate))
    log_odds = base[group]
    nodes = np.empty((len(ids), params.n_estimators, 2**params.max_depth - 1), np.int32)
    leaves = np.empty((len(ids), params.n_estimators, 2**params.max_depth), np.float32)
    for tree in range(params.n_estimators):
        drawn = (
            weight
            * _QUANTISATION_SCALE
            * _sample_within_group(
                row_place, params.subsample, params.random_state, tree, 0
            )
        )
        allowed = _sample_within_group(
            column_place, params.colsample_bytree, params.random_state, tree, 1
        )
        p = 1 / (1 + np.exp(-log_odds))
        # One complex number carries a row's gradient and curvature through every sum.
        slopes = np.rint(
            (p - label) * drawn
        ) / _QUANTISATION_SCALE + 1j / _QUANTISATION_SCALE * np.rint(
            p * (1 - p) * drawn
        )
        offered = np.flatnonzero(allowed | np.isinf(splits.high))
        chosen, leaf = _grow(group, bins, splits.pick(offered), slopes, params)
        nodes[:, tree] = offered[chosen]
        sums = np.zeros(leaves[:, tree].size, complex)
        np.add.at(sums, leaf, slopes)
        steps = -params.learning_rate * sums.real / (sums.imag + params.reg_lambda)
        leaves[:, tree] = steps.reshape(len(ids), -1)
        log_odds += steps[leaf]
    leaves[:, 0] += base[:, None]

    tests = np.column_stack([splits.input, splits.low, splits.high])
    boosters = {}
    for i, group_id in enumerate(ids.tolist()):
        used, renumbered = np.unique(nodes[i], return_inverse=True)
        boosters[group_id] = Booster(
            tests[used], renumbered.astype(np.min_scalar_type(len(used))), leaves[i]
        )
    return boosters


def _offset_from_group_start(numbers: np.ndarray, group: np.ndarray) -> np.ndarray:
    return numbers - numbers[np.searchsorted(group, group)]


def _sample_within_group(place: np.ndarray, share: float, *seed: int) -> np.ndarray:
    """Sample rows or columns by their place within their own group."""
    return (np.random.default_rng(seed).random(place.max() + 1) < share)[place]


def _bin_inputs(
    group: np.ndarray, x: np.ndarray, numeric: int, max_bin: int
) -> tuple[np.ndarray, _Splits]:
    """Number the bins of all groups and inputs from 1, and list the splits group by group.

    Each group's list opens with the unbounded split that sends everything left, and so stands for none.
    """
    sizes = np.bincount(group)
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    bins = np.empty(x.T.shape, np.intp)
    parts = []
    used = 0
    for j, column in enumerate(x.T):
        order = np.lexsort((column, group))
        values = column[order]
        # A bin opens with every new group or value; numbers then share bins by their middle rank.
        opens = np.union1d(starts, np.flatnonzero(np.diff(values)) + 1)
        if j < numeric:
            middle = (
                opens + np.diff(opens, append=len(values)) / 2 - starts[group[opens]]
            )
            quantile = np.where(
                values[opens] == MISSING_SENTINEL,
                -1,
                middle * max_bin // sizes[group[opens]],
            )
            opens = np.union1d(starts, opens[np.flatnonzero(np.diff(quantile)) + 1])
        stops = np.append(opens[1:], len(values))
        owner = group[opens]
        numbers = used + 1 + np.arange(len(opens))
        bins[j, order], used = np.repeat(numbers, stops - opens), numbers[-1]

        part = _Splits(
            owner,
            np.full(len(opens), j),
            numbers,
            numbers,
            values[opens],
            values[opens],
        )
        if j < numeric:
            above = values[np.minimum(stops, len(values) - 1)]
            midway = np.minimum(
                (values[stops - 1] + above) / 2, np.nextafter(above, -np.inf)
            )
            lowest = numbers[np.searchsorted(owner, owner)]
            part = part._replace(
                first=lowest, low=np.full(len(opens), -np.inf), high=midway
            )
        parts.append(part)

    first = np.minimum.reduceat(bins[0], starts)
    last = np.maximum.reduceat(bins[0], starts)
    unbounded = np.full(len(starts), np.inf)
    unsplit = _Splits(
        group[starts], np.zeros_like(starts), first, last, -unbounded, unbounded
    )
    splits = _Splits(*map(np.concatenate, zip(unsplit, *parts)))
    return bins, splits.pick(np.argsort(splits.group, kind="stable"))


def _min_child_weights(
    splits: _Splits, bins: np.ndarray, group: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """The weight of all the group's rows on the lighter side of each split."""
    upto = np.bincount(bins.ravel(), np.tile(weight, len(bins))).cumsum()
    left = upto[splits.last] - upto[splits.first - 1]
    return np.minimum(left, np.bincount(group, weight)[splits.group] - left)


def _grow(
    group: np.ndarray,
    bins: np.ndarray,
    splits: _Splits,
    slopes: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow one tree for every group. Returns the split at each group's nodes, and each row's leaf.

    Sums are arrays with a row for each node of the level and a column for each split.
    """
    unsplit = np.flatnonzero(np.isinf(splits.high))
    counts = np.bincount(splits.group)
    stride = bins[-1].max() + 1
    rows = np.arange(len(group))

    def left_sums(
        counted: np.ndarray | slice, node: np.ndarray | int, width: int
    ) -> np.ndarray:
        histogram = np.zeros(width * stride, complex)
        offset = node * stride
        amounts = slopes[counted]
        for column in bins:
            np.add.at(histogram, offset + column[counted], amounts)
        upto = histogram.reshape(width, stride).cumsum(axis=1)
        return upto.take(splits.last, axis=1) - upto.take(splits.first - 1, axis=1)

    def worth(sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / (sums.imag + params.reg_lambda)

    def best_splits(left: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Each group's first split of the highest merit in one node."""
        right = whole.repeat(counts) - left
        merit = (worth(left) + worth(right)) * (
            np.minimum(left.imag, right.imag) >= params.min_child_weight
        )
        merit[unsplit] = worth(whole) + _MIN_GAIN
        highest = np.flatnonzero(
            merit == np.maximum.reduceat(merit, unsplit).repeat(counts)
        )
        return highest[np.searchsorted(highest, unsplit)]

    # `at` numbers a row's node across all groups: group * width + node.
    at, left, levels = group, left_sums(slice(None), 0, 1), []
    for width in (2**level for level in range(params.max_depth)):
        whole = left.take(unsplit, axis=1)
        best = np.stack([best_splits(*sums) for sums in zip(left, whole)])
        levels.append(best.T)

        chosen = splits.pick(best.T.ravel())
        own_bin = bins.take((chosen.input * len(group))[at] + rows)
        goes_right = (own_bin < chosen.first[at]) | (own_bin > chosen.last[at])
        if len(levels) < params.max_depth:
            # Only the lighter child is counted; the other has what is left of its parent's sums.
            right_is_lighter = (
                2 * np.take_along_axis(left.imag, best, axis=1) > whole.imag
            )
            counted = np.flatnonzero(goes_right == right_is_lighter.T.ravel()[at])
            lighter = left_sums(counted, at[counted] & (width - 1), width)
            children = np.empty((width, 2, left.shape[1]), complex)
            second = np.subtract(left, lighter, out=children[:, 1])
            np.copyto(second, lighter, where=right_is_lighter.repeat(counts, axis=1))
            np.subtract(left, second, out=children[:, 0])
            left = children.reshape(2 * width, -1)
        at = 2 * at + goes_right
    return np.hstack(levels), at
