"""Exact-decimal money arithmetic for the order fact.

Amounts arrive as doubles parsed from text. Each is cast to a decimal wide enough
for the text it came from, every metric is computed from those unrounded values,
and each stored metric is rounded half up to cents on its own. The widest
intermediate is decimal(36,12), so no digit is lost before the final rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Cost of goods sold as a fraction of net revenue, by exact sub-category text.
COST_RATES = {"Smartphones": "0.70", "Laptops": "0.80", "Peripherals": "0.40"}
# Rate for every other sub-category, NULL included.
DEFAULT_COST_RATE = "0.60"

QUANTITY = DecimalType(9, 2)
PRICE = DecimalType(14, 4)
DISCOUNT = DecimalType(5, 4)
EXPENSE = DecimalType(14, 4)
BALANCE = DecimalType(20, 6)
MONEY = DecimalType(12, 2)
RATE = DecimalType(3, 2)
TOTAL = DecimalType(22, 2)


def exact(c: Column | str, dtype: DecimalType) -> Column:
    """A parsed double as an exact decimal (Spark converts through the shortest
    decimal text of the double, so 0.05 stays 0.05)."""
    return (F.col(c) if isinstance(c, str) else c).cast(dtype)


def round_money(c: Column) -> Column:
    """Round half up to cents and store as decimal(12,2); an overflow raises."""
    return F.round(c, 2).cast(MONEY)


def gross_revenue(quantity: Column, unit_price: Column) -> Column:
    """quantity × unit_price."""
    return quantity * unit_price


def net_revenue(gross: Column, discount_pct: Column) -> Column:
    """gross × (1 − discount), the discount being a fraction."""
    return gross * (F.lit(Decimal("1")) - discount_pct)


def cost_rate(sub_category: Column, rates: dict[str, str] | None = None,
              default: str = DEFAULT_COST_RATE) -> Column:
    """The cost rate of a sub-category, matched exactly (case-sensitive)."""
    rates = COST_RATES if rates is None else rates
    expr = None
    for name, rate in rates.items():
        lit = F.lit(Decimal(rate)).cast(RATE)
        expr = F.when(sub_category == name, lit) if expr is None else expr.when(sub_category == name, lit)
    fallback = F.lit(Decimal(default)).cast(RATE)
    return fallback if expr is None else expr.otherwise(fallback)


def cost_of_goods_sold(net: Column, sub_category: Column, rates: dict[str, str] | None = None,
                       default: str = DEFAULT_COST_RATE) -> Column:
    """net revenue × the sub-category's cost rate."""
    return net * cost_rate(sub_category, rates, default)


def gross_profit(net: Column, cogs: Column) -> Column:
    """net revenue − cost of goods sold."""
    return net - cogs


def net_income(profit: Column, operating_expenses: Column) -> Column:
    """gross profit − operating expenses; NULL when the expenses are unknown."""
    return profit - operating_expenses


def fact_metrics(quantity: Column, unit_price: Column, discount_pct: Column,
                 operating_expenses: Column, sub_category: Column,
                 rates: dict[str, str] | None = None, default: str = DEFAULT_COST_RATE) -> dict[str, Column]:
    """The five stored metrics from unrounded inputs, each rounded on its own."""
    q = exact(quantity, QUANTITY)
    p = exact(unit_price, PRICE)
    d = exact(discount_pct, DISCOUNT)
    e = exact(operating_expenses, EXPENSE)
    gross = gross_revenue(q, p)
    net = net_revenue(gross, d)
    cogs = cost_of_goods_sold(net, sub_category, rates, default)
    profit = gross_profit(net, cogs)
    return {
        "gross_revenue": round_money(gross),
        "net_revenue": round_money(net),
        "cost_of_goods_sold": round_money(cogs),
        "gross_profit": round_money(profit),
        "net_income": round_money(net_income(profit, e)),
    }


def line_revenue(quantity: Column, unit_price: Column) -> Column:
    """quantity × unit_price of one parsed feed row as an unrounded exact decimal,
    for sums that are rounded once at the end."""
    return exact(quantity, PRICE) * exact(unit_price, PRICE)


def round_total(c: Column) -> Column:
    """Round a sum half up to cents as decimal(22,2)."""
    return F.round(c, 2).cast(TOTAL)
