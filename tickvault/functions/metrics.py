"""Price, analyst and screener formulas as column expressions.

Rounding is half-to-even on the double value, written as ``rint(x * 100) / 100``
(Spark's ``round`` rounds half up, and ``bround`` works on the decimal form, so
neither matches).  Rating thresholds are double literals: ``90 * 0.7`` is
62.99999999999999, so 63 of 90 counts as "Strong Buy".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Consensus labels and the share thresholds that select them.
STRONG_BUY, BUY, SELL, HOLD = "Strong Buy", "Buy", "Sell", "Hold"
STRONG_BUY_SHARE, BUY_SHARE, SELL_SHARE = 0.7, 0.5, 0.3
# The screener's pass and fail labels.
PASS_LABEL, FAIL_LABEL = "✅ Pass", "❌ Fail"
# Share of the one-year upside assumed to be realised in three months.
THREE_MONTH_SHARE = 0.25

RATING_COLUMNS = ("strong_buy", "buy", "hold", "sell", "strong_sell")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round2_half_even(x: Column | str) -> Column:
    """Round a double to 2 places, half to even, never returning -0.0."""
    return F.rint(_c(x) * 100.0) / 100.0 + F.lit(0.0)


def price_spread(high: Column | str, low: Column | str) -> Column:
    return _c(high) - _c(low)


def relative_spread(high: Column | str, low: Column | str, open_: Column | str) -> Column:
    """(high - low) / open when open > 0, else 0; not rounded."""
    return F.when(_c(open_) > 0, (_c(high) - _c(low)) / _c(open_)).otherwise(F.lit(0.0))


def _upside_raw(price: Column | str, median: Column | str) -> Column:
    return (_c(median) - _c(price)) / _c(price) * 100.0


def _guarded(price: Column | str, median: Column | str, value: Column) -> Column:
    return F.when((_c(price) > 0) & (_c(median) > 0), value).otherwise(F.lit(0.0))


def upside_potential(price: Column | str, median: Column | str) -> Column:
    """One-year upside in percent to the median target, 2 places; 0 without a price or target."""
    return _guarded(price, median, round2_half_even(_upside_raw(price, median)))


def estimated_gain_3m(price: Column | str, median: Column | str) -> Column:
    """A quarter of the unrounded upside, then rounded; same guard."""
    return _guarded(price, median,
                    round2_half_even(_upside_raw(price, median) * THREE_MONTH_SHARE))


def total_analyst_ratings(*counts: Column | str) -> Column:
    cols = counts or RATING_COLUMNS
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + _c(c).cast("bigint")
    return total


def consensus_rating(strong_buy="strong_buy", buy="buy", hold="hold", sell="sell",
                     strong_sell="strong_sell") -> Column:
    """First match wins: Strong Buy, Buy, Sell, else Hold (also for no ratings)."""
    total = total_analyst_ratings(strong_buy, buy, hold, sell, strong_sell).cast("double")
    bulls = (_c(strong_buy) + _c(buy)).cast("double")
    bears = (_c(sell) + _c(strong_sell)).cast("double")
    return (F.when(bulls > total * F.lit(STRONG_BUY_SHARE), F.lit(STRONG_BUY))
            .when(bulls > total * F.lit(BUY_SHARE), F.lit(BUY))
            .when(bears > total * F.lit(SELL_SHARE), F.lit(SELL))
            .otherwise(F.lit(HOLD)))


def shares_to_buy(budget: Column | str, price: Column | str) -> Column:
    """Fractional shares the budget buys; null when the price is 0."""
    return F.try_divide(_c(budget), _c(price))


def expected_profit_3m(budget: Column | str, gain_pct: Column | str) -> Column:
    return _c(budget) * (_c(gain_pct) / 100.0)


def meets_target(gain_pct: Column | str, target_pct: Column | str) -> Column:
    """Pass when the gain reaches the target; null when the target is null."""
    return (F.when(_c(target_pct).isNull(), F.lit(None).cast("string"))
            .when(_c(gain_pct) >= _c(target_pct), F.lit(PASS_LABEL))
            .otherwise(F.lit(FAIL_LABEL)))
