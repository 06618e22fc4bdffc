"""Statistical expressions that return null, rather than an error or NaN, when undefined."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from airshed.functions.columns import as_column

# Relative tolerance: means of equal values can differ by this much from rounding error alone.
ROUNDING_TOLERANCE = 1e-11

# The count and means of (x, y) pairs, and the sums of products of deviations from those means.
MERGEABLE_MOMENTS = "struct<n:bigint,x:double,y:double,xy:double,xx:double,yy:double>"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), as_column(value))


def truncate_toward_zero(value: Column) -> Column:
    """Return the integer part of a double as a double: -3.7 becomes -3.0."""
    return value - value % 1


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def log_concentration(concentration: Column | str) -> Column:
    """Return ln(1 + concentration), so ratios become differences. Negatives are clamped to 0."""
    return F.log1p(clamp(as_column(concentration), 0.0, float("inf")))


def name_of_greatest(values: dict[str, Column]) -> Column:
    """Return the name of the largest non-null value, choosing the first on a tie."""
    max_value = F.greatest(*values.values())
    return F.coalesce(
        *[F.when(value == max_value, name) for name, value in values.items()]
    )


def varies(value: Column | str) -> Column:
    """Check whether a group's values differ. Computed variance can be nonzero for equal values."""
    return F.min(value) < F.max(value)


def pair_moments(x: str, y: str, window: WindowSpec | None = None) -> Column:
    """Aggregate the inputs to `correlation_from_moments` over rows with non-null `x` and `y`.

    xx, yy and xy are sums of products of deviations from the means. x_noise and y_noise bound the
    sum of squares that rounding error alone can produce for each column.
    """
    moments = {
        "xy": f"regr_sxy({y}, {x})",
        "xx": f"regr_sxx({y}, {x})",
        "yy": f"regr_syy({y}, {x})",
        "x_noise": f"sum(if({y} IS NULL, NULL, {ROUNDING_TOLERANCE**2} * {x} * {x}))",
        "y_noise": f"sum(if({x} IS NULL, NULL, {ROUNDING_TOLERANCE**2} * {y} * {y}))",
    }
    return F.struct(
        *[aggregate_over(F.expr(sql), window).alias(n) for n, sql in moments.items()]
    )


def mergeable_moments(x: str, y: str) -> Column:
    """Aggregate rows with non-null `x` and `y` into a `MERGEABLE_MOMENTS` struct."""
    aggs = {
        "n": "count",
        "x": "avgx",
        "y": "avgy",
        "xy": "sxy",
        "xx": "sxx",
        "yy": "syy",
    }
    return F.expr(
        f"struct({', '.join(f'regr_{f}({y}, {x}) AS {n}' for n, f in aggs.items())})"
    )


def pooled_moments(partials_col: str) -> Column:
    """Merge a small number of partial `mergeable_moments` per group into a `pair_moments` struct.

    Uses the differences between means (Chan, Golub and LeVeque) to avoid catastrophic cancellation.
    """
    n, weight = "(a.n + b.n)", "b.n / (a.n + b.n)"
    means = [f"a.{var} + (b.{var} - a.{var}) * ({weight}) AS {var}" for var in "xy"]
    products = [
        f"a.{p}{q} + b.{p}{q} + (b.{p} - a.{p}) * (b.{q} - a.{q}) * a.n * {weight} AS {p}{q}"
        for p, q in ("xy", "xx", "yy")
    ]
    noise = [
        f"{ROUNDING_TOLERANCE**2} * (m.{v}{v} + m.n * m.{v} * m.{v}) AS {v}_noise"
        for v in "xy"
    ]
    return F.expr(f"""aggregate(
            sort_array(collect_list(if({partials_col}.n > 0, {partials_col}, NULL))),
            cast(struct(0, 0, 0, 0, 0, 0) AS {MERGEABLE_MOMENTS}),
            (a, b) -> struct({n} AS n, {", ".join(means + products)}),
            m -> struct(m.xy AS xy, m.xx AS xx, m.yy AS yy, {", ".join(noise)}))""")


def correlation_from_moments(moments_col: str) -> Column:
    """Compute Pearson's correlation from a `pair_moments` column; null unless both variables vary.

    The built-in `corr` fails under ANSI mode when either variable is constant, and it treats
    rounding error in a constant variable as real variance.
    """
    xy, xx, yy = (f"{moments_col}.{name}" for name in ("xy", "xx", "yy"))
    both_vary = f"{xx} > {moments_col}.x_noise AND {yy} > {moments_col}.y_noise"
    return F.expr(
        f"if({both_vary}, greatest(-1, least(1, {xy} * pow({xx} * {yy}, -0.5))), NULL)"
    )


def aggregate_over(aggregate: Column, window: WindowSpec | None) -> Column:
    """Apply the aggregate over `window` if given; otherwise return it unchanged for `groupBy`."""
    return aggregate if window is None else aggregate.over(window)
