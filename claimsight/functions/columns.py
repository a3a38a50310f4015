"""Column expressions used across reports: rounding, labels, bands and risk levels.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ledger labels that count as confirmed fraud when compared exactly.
POSITIVE_FRAUD_LABELS = ["Yes", "1", "TRUE", "true"]

# Risk thresholds of the scorer: below 0.5 Low, below 0.7 Medium, otherwise High.
MEDIUM_RISK_THRESHOLD = 0.5
HIGH_RISK_THRESHOLD = 0.7

# Business limits on claim value and product age (days).
MAX_CLAIM_AMOUNT = 100000
MIN_PRODUCT_AGE = 0
MAX_PRODUCT_AGE = 3650


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round a double half away from zero, as SQL ROUND does on decimals.

    Written as scaled floor arithmetic so that every engine computing it gives
    the same bits (``round`` on a double rounds its decimal text instead).
    """
    x = col_of(c).cast("double")
    scale = float(10 ** digits)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals, as NumPy and pandas do."""
    scale = float(10 ** digits)
    return F.rint(col_of(c).cast("double") * F.lit(scale)) / F.lit(scale)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never an ANSI error)."""
    return F.try_divide(num, den)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Calendar days from ``earlier`` to ``later``; NULL when either is NULL."""
    return F.datediff(col_of(later), col_of(earlier))


def is_confirmed_fraud(label: str | Column, ignore_case: bool = False) -> Column:
    """1 when the ledger label is a positive label, 0 for any other label, NULL when missing.

    Labels compare exactly by default; ``ignore_case`` trims and case-folds first.
    """
    lab = col_of(label)
    if ignore_case:
        hit = F.lower(F.trim(lab)).isin(sorted({v.lower() for v in POSITIVE_FRAUD_LABELS}))
    else:
        hit = lab.isin(POSITIVE_FRAUD_LABELS)
    return F.when(lab.isNull(), F.lit(None).cast("int")).when(hit, F.lit(1)).otherwise(F.lit(0))


def risk_category(score: str | Column) -> Column:
    """Report category of a raw score: High Risk at 0.7, Medium Risk at 0.5, else Low Risk (NULL too)."""
    s = col_of(score)
    return (F.when(s >= HIGH_RISK_THRESHOLD, F.lit("High Risk"))
            .when(s >= MEDIUM_RISK_THRESHOLD, F.lit("Medium Risk"))
            .otherwise(F.lit("Low Risk")))


def risk_level(probability: str | Column) -> Column:
    """Scorer risk level of an unrounded probability: Low below 0.5, Medium below 0.7, else High."""
    p = col_of(probability)
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p < MEDIUM_RISK_THRESHOLD, F.lit("Low"))
            .when(p < HIGH_RISK_THRESHOLD, F.lit("Medium"))
            .otherwise(F.lit("High")))


def right_closed_band(c: str | Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the right-closed interval (edges[i], edges[i+1]] holding the value.

    The last label is open above.  Values at or below the first edge, and NULL,
    get no band.
    """
    x = col_of(c)
    expr = None
    for i, label in enumerate(labels):
        lo = edges[i]
        cond = x > lo if i == len(labels) - 1 else (x > lo) & (x <= edges[i + 1])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``least``/``greatest`` would skip it)."""
    x = col_of(c)
    return F.when(x.isNull(), x).when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def ratio_half_up(num: str | Column, den: str | Column, digits: int) -> Column:
    """Exact num / den rounded half away from zero to ``digits`` decimals, as a double.

    For integral (or fixed-point already scaled to integral) ``num`` and positive
    integral ``den``.  Works in decimal(38,0) so that sums of money and counts
    round exactly, with no binary-fraction error at half-way points.  NULL when
    ``den`` is 0 or either input is NULL.
    """
    n = col_of(num).cast("decimal(38,0)")
    d = col_of(den).cast("decimal(38,0)")
    scale = 10 ** digits
    a = F.abs(n) * F.lit(2 * scale).cast("decimal(38,0)") + d
    b = d * F.lit(2).cast("decimal(38,0)")
    q = ((a - a % b) / b).cast("decimal(38,0)")
    value = (F.signum(n) * q.cast("double")) / F.lit(float(scale))
    return F.when(d > 0, value)


def cents(amount: str | Column) -> Column:
    """A decimal(…,2) money value as an integral count of hundredths."""
    return (col_of(amount) * F.lit(100)).cast("decimal(38,0)")


def mean_half_up(value: str | Column, digits: int) -> Column:
    """Aggregate: mean of the non-NULL values rounded half up to ``digits`` decimals, exactly.

    Values are summed as decimal(20,10) (a double becomes its shortest decimal
    text), so a mean that falls exactly on a half rounds the same way whatever
    the summation order.  NULL when there are no values.
    """
    v = col_of(value).cast("decimal(20,10)")
    scale = F.lit(10 ** 10).cast("decimal(38,0)")
    return ratio_half_up((F.sum(v) * scale).cast("decimal(38,0)"), F.count(v).cast("decimal(38,0)") * scale, digits)
