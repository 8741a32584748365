"""Column expressions for a snapshot row's total gain and its asset and FX components.

Valuing a holding at its average purchase exchange rate removes the FX component from its gain.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col


def total_gain() -> Column:
    """Return market value minus net cost, both in the base currency."""
    return col("market_value_base") - col("cumulative_cost_base")


def asset_gain() -> Column:
    """Return the gain with the exchange rate held at the average purchase rate."""
    return col("market_value_on_cost_currency") - col("cumulative_cost_base")


def fx_gain() -> Column:
    """Return the gain attributable to exchange rate changes."""
    return col("market_value_base") - col("market_value_on_cost_currency")
