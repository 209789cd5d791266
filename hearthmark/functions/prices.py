"""Conversions between dollar prices and the log scale used for training."""

from hearthmark.columns import PRICE

HAS_PRICE = f"{PRICE} > 0"

# The standard normal quantile that leaves 10% in each tail.
Z_80 = 1.2816
CONFIDENCE = 0.8


def to_log(dollars: str) -> str:
    """Compute ``ln(1 + dollars)``, clipping negative amounts to zero."""
    return f"log1p({clip_negative(dollars)})"


def to_dollars(log_price: str) -> str:
    return clip_negative(f"expm1({log_price})")


def clip_negative(amount: str) -> str:
    """Clip negative values to zero. Unlike ``greatest(amount, 0)``, this preserves nulls."""
    return f"if({amount} < 0, 0D, {amount})"


def prediction_interval(price: str, rmse_log: str) -> dict[str, str]:
    """Build the 80% prediction interval. Without a positive RMSE, both bounds equal the price and confidence is 0."""

    def bound(z: float) -> str:
        return f"if({rmse_log} > 0, round((1 + {price}) * exp({z}D * {rmse_log}) - 1, 2), {price})"

    return {
        "lower_price": bound(-Z_80),
        "upper_price": bound(Z_80),
        "confidence": f"if({rmse_log} > 0, {CONFIDENCE}D, 0D)",
    }
