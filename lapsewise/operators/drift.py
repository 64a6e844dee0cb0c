"""Feature drift against a training-time reference sample.

Both samples are binned on the quantiles of the pooled sample. Bins are left-closed, duplicate edges are
kept, and counts use add-one smoothing. Monitoring uses `kl`, the KL divergence KL(reference || current);
`standard_psi` adds the opposite direction and is about twice as large.

A value is below an interpolated edge if and only if its last position in the pooled sample precedes the
edge's position, so bins are derived from ranks and no edge is ever computed or compared in floating point.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapsewise.frames import aggregate, stacked, with_known
from lapsewise.functions.numbers import is_finite
from lapsewise.functions.sql import literal, over
from lapsewise.operators.ranks import with_running_totals
from lapsewise.operators.splits import SEED
from lapsewise.schemas import MONITORED_FEATURES

DRIFT_BINS = 10
DRIFT_THRESHOLD = 0.2
REFERENCE_SAMPLE_SIZE = 500

_NUM_SALT_BUCKETS = 256


def compute_divergences(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `kl` and `standard_psi` from cumulative bin counts. Both are null if either sample is empty.

    `counts` must have the sample sizes `n_current` and `n_reference`, and the arrays `current_below` and
    `reference_below` with the number of values below each inner bin edge.
    """

    def bin_proportions_expr(side: str) -> str:
        below_col, size_col = f"{side}_below", f"n_{side}"
        proportion = f"(start, stop) -> (stop - start + 1) / ({size_col} + size({below_col}) + 1)"
        return f"zip_with(array_prepend({below_col}, 0L), array_append({below_col}, {size_col}), {proportion})"

    def sum_over_bins(term: str) -> str:
        terms = f"zip_with({bin_proportions_expr('current')}, {bin_proportions_expr('reference')}, (cur, ref) -> {term})"
        return f"IF(n_current > 0 AND n_reference > 0, aggregate({terms}, 0D, (a, b) -> a + b), NULL)"

    return counts.selectExpr(
        *by,
        "n_current",
        "n_reference",
        f"{sum_over_bins('ref * ln(ref / cur)')} AS kl",
        f"{sum_over_bins('(cur - ref) * ln(cur / ref)')} AS standard_psi",
    )


def _edge_position(edge: str | int, pool_size: str, bins: int) -> str:
    """Return a SQL expression for a bin edge's 0-based position in the pooled sample, rounded up."""
    return f"(({edge} * ({pool_size} - 1) + {bins - 1}) DIV {bins})"


def _pooled_counts(
    current: DataFrame,
    reference: DataFrame,
    by: Sequence[str],
    reference_by: Sequence[str],
) -> DataFrame:
    """Count both samples by value. Null and non-finite current values get weight 0 so their group is retained."""
    value_is_finite = is_finite("value")
    current_rows = with_known(current, by).selectExpr(
        *by,
        f"IF({value_is_finite}, value, 0D) AS value",
        f"IF({value_is_finite}, 1, 0) AS cur",
        "0 AS ref",
    )
    reference_rows = reference.filter(value_is_finite).selectExpr(
        *reference_by, "value", "0 AS cur", "1 AS ref"
    )
    pooled = current_rows.unionByName(reference_rows, allowMissingColumns=True)
    return aggregate(pooled, [*by, "value"], "sum(cur) AS cur", "sum(ref) AS ref")


def drift(
    current: DataFrame,
    reference: DataFrame,
    by: Sequence[str] = ("feature",),
    bins: int = DRIFT_BINS,
) -> DataFrame:
    """Compute the drift of each group's finite `value`s against the same group in the reference."""
    ranked = with_running_totals(
        _pooled_counts(current, reference, by, by), by, "value", ["cur", "ref"]
    )
    positions = [
        _edge_position(edge, "cur_total + ref_total", bins) for edge in range(1, bins)
    ]

    def count_below_edges(side: str) -> str:
        return f"array({', '.join(f'sum(IF(cur_upto + ref_upto <= {p}, {side}, 0))' for p in positions)})"

    counts = aggregate(
        ranked,
        by,
        "sum(cur) AS n_current",
        "sum(ref) AS n_reference",
        f"{count_below_edges('cur')} AS current_below",
        f"{count_below_edges('ref')} AS reference_below",
    )
    return compute_divergences(counts, by)


def shared_reference_drift(
    current: DataFrame,
    reference: DataFrame,
    segment_cols: Sequence[str],
    on: Sequence[str] = ("feature",),
    bins: int = DRIFT_BINS,
) -> DataFrame:
    """Compute drift per segment, pooling each segment with the full reference sample that matches it on `on`.

    The reference is not replicated per segment. It is ranked once, and the same pass counts the reference
    values that precede each current value. Adding the value's rank within its segment gives its position
    in the segment's pooled sample. An edge that falls between two current values is located by its rank in
    the reference.
    """
    by = [*on, *segment_cols]
    pooled = with_running_totals(
        _pooled_counts(current, reference, by, on), on, "value", ["ref"], ties=True
    )
    ranked_current = with_running_totals(pooled.filter("ref = 0"), by, "value", ["cur"])

    position = _edge_position("edge", "cur_total + ref_total", bins)
    edges = aggregate(
        ranked_current.selectExpr("*", f"explode({literal(range(1, bins))}) AS edge"),
        [*by, "cur_total", "ref_total", "edge"],
        f"sum(IF(cur_upto + ref_upto <= {position}, cur, 0)) AS cur_below",
        f"min(IF(cur_upto + ref_upto > {position}, ref_below, ref_total)) AS below_next_current",
    ).selectExpr("*", f"{position} - cur_below AS place")

    counts = aggregate(
        _with_tie_start_position(edges, pooled.filter("ref > 1"), on),
        by,
        "max(cur_total) AS n_current",
        "max(ref_total) AS n_reference",
        "sort_array(collect_list(cur_below)) AS current_below",
        "sort_array(collect_list(least(below_next_current, place, ties_start))) AS reference_below",
    )
    return compute_divergences(counts, by)


def _with_tie_start_position(
    edges: DataFrame, tied_values: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add the position of the first occurrence where the reference value at an edge's `place` is tied.

    Positions are bucketed into blocks of size sqrt(n), where n is the sample size. This turns the range join
    into an equi-join in which both the blocks per value and the values per block are bounded by sqrt(n).
    """
    block_size = "greatest(ceil(sqrt(ref_total)), 1)"
    tie_ranges = tied_values.selectExpr(
        *(f"{key} AS run_{key}" for key in on),
        f"explode(sequence(ref_below DIV {block_size}, (ref_upto - 1) DIV {block_size})) AS block",
        "ref_below AS ties_start",
        "ref_upto AS ties_stop",
    )
    join_conditions = [f"{key} = run_{key}" for key in on]
    join_conditions += [
        f"place DIV {block_size} = block",
        "place >= ties_start",
        "place < ties_stop",
    ]
    return edges.join(tie_ranges, expr(" AND ".join(join_conditions)), "left")


def sample_reference(
    accounts: DataFrame,
    by: Sequence[str] = ("partner_id",),
    features: Sequence[str] = MONITORED_FEATURES,
    sample_size: int = REFERENCE_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Draw a uniform, deterministic sample of up to `sample_size` accounts' values per group and feature.

    Keeps the rows with the lowest hashes. Rows are ranked within salt buckets first, so no single task has to
    sort an entire large group.
    """
    group_cols = [*by, "feature"]
    sampled = (
        stacked(
            with_known(accounts, by), features, keep=[*by, "account_id"], name="feature"
        )
        .filter(is_finite("value"))
        .selectExpr("*", f"xxhash64({seed}, feature, account_id) AS draw")
        .selectExpr("*", f"pmod(draw, {_NUM_SALT_BUCKETS}) AS salt")
    )
    for partition_cols in ([*group_cols, "salt"], group_cols):
        ranked = sampled.selectExpr(
            "*", f"row_number() {over(partition_cols, 'draw, account_id')} AS place"
        )
        sampled = ranked.filter(f"place <= {sample_size}").drop("place")
    return sampled.select(*group_cols, "account_id", "value")
