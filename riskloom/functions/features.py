"""Derived company features: financial ratios, profile features and flags.

Each ratio is a native expression over the raw columns.  Formulas are kept
in the order of operations they are defined with, so doubles match exactly
(``r_4_a`` is ``revenue / TA - TL`` as defined, not ``revenue / (TA - TL)``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.functions.arith import ieee_divide

Getter = Callable[[str], Column]


def _tl(c: Getter) -> Column:
    """Total liabilities."""
    return c("ab_long_term_liabilities") + c("ab_other_borrowings") + c("ab_short_term_borrowing")


def _ta(c: Getter) -> Column:
    """Total assets (own plus borrowed capital)."""
    return c("ab_own_capital") + c("ab_borrowed_capital")


def _cl(c: Getter) -> Column:
    """Current liabilities."""
    return c("ab_short_term_borrowing") + c("ab_accounts_payable") + c("ab_other_borrowings")


def _fca(c: Getter) -> Column:
    """Fast current assets: current assets less inventory."""
    return c("ab_mobile_current_assets") - c("ab_inventory")


def _rev(c: Getter) -> Column:
    return c("ar_revenue")


div = ieee_divide

#: The 30 financial ratios, each as a function of a column getter.
RATIO_FORMULAS: dict[str, Callable[[Getter], Column]] = {
    "r_1_a": lambda c: div(_rev(c), c("ab_accounts_receivable") / 12),
    "r_2_a": lambda c: div(c("ar_sale_cost"), c("ab_inventory") / 12),
    "r_3_a": lambda c: div(c("ar_selling_expenses"), c("ar_total_expenses") / 12),
    "r_4_a": lambda c: div(_rev(c), _ta(c)) - _tl(c),
    "r_5_a": lambda c: div(_rev(c), c("ab_immobilized_assets") / 12),
    "r_6_a": lambda c: div(_rev(c), c("ab_mobile_current_assets") + c("ab_cash_and_securities")),
    "r_7_a": lambda c: div(c("ar_sale_profit"), _rev(c)),
    "r_8_a": lambda c: div(c("ar_profit_before_tax"), _rev(c)),
    "r_9_a": lambda c: div(c("ar_net_profit"), _rev(c)),
    "r_10_a": lambda c: div(c("ab_short_term_borrowing"), _cl(c)),
    "r_11_a": lambda c: div(c("ab_accounts_payable"), _cl(c)),
    "r_12_a": lambda c: div(c("ab_inventory"), _rev(c)),
    "r_13_a": lambda c: div(c("ab_long_term_liabilities"), _rev(c)),
    "r_15_a": lambda c: div(c("ar_taxes"), _rev(c)),
    "r_16_a": lambda c: div(c("ab_inventory"), c("ab_borrowed_capital")),
    "r_17_a": lambda c: div(c("ab_inventory"), c("ab_mobile_current_assets")),
    "r_18_a": lambda c: div(c("ab_inventory"), c("ab_accounts_payable")),
    "r_19_a": lambda c: div(c("ab_accounts_receivable"),
                            c("ab_cash_and_securities") + c("ab_accounts_receivable")),
    "r_20_a": lambda c: div(c("ab_cash_and_securities"), c("ab_borrowed_capital")),
    "r_21_a": lambda c: div(c("ab_cash_and_securities"), c("ab_short_term_borrowing")),
    "r_22_a": lambda c: div(c("ab_cash_and_securities"),
                            c("ab_short_term_borrowing") + c("ab_accounts_payable")),
    "r_23_a": lambda c: div(c("ab_cash_and_securities"), _cl(c)),
    "r_24_a": lambda c: div(c("ar_profit_before_tax"), c("ar_net_profit")),
    "r_25_a": lambda c: div(_tl(c), _ta(c)),
    "r_26_a": lambda c: div(c("ab_accounts_receivable") + c("ab_cash_and_securities"), _ta(c)),
    "r_27_a": lambda c: div(c("ab_mobile_current_assets"), c("ab_short_term_borrowing")),
    "r_28_a": lambda c: div(_fca(c), c("ab_short_term_borrowing")),
    "r_29_a": lambda c: div(c("ar_sale_profit"), _ta(c)),
    "r_30_a": lambda c: div(_rev(c), c("ab_accounts_receivable") + c("ab_cash_and_securities")),
    "r_31_a": lambda c: div(_rev(c), c("ab_accounts_receivable") + c("ab_cash_and_securities")
                            + c("ab_inventory")),
}

PROFILE_FORMULAS: dict[str, Callable[[Getter], Column]] = {
    "n_1": lambda c: c("ogrn_age") * c("ogrn_age") - c("adr_actual_age") * c("adr_actual_age"),
    "n_2": lambda c: div(c("ul_capital_sum"), c("ul_founders_cnt")),
}

DERIVED_FORMULAS = {**RATIO_FORMULAS, **PROFILE_FORMULAS}


def formula_inputs(name: str) -> list[str]:
    """Raw columns a derived feature reads, in first-use order."""
    seen: list[str] = []

    def getter(col_name: str) -> Column:
        if col_name not in seen:
            seen.append(col_name)
        return F.col(col_name)

    DERIVED_FORMULAS[name](getter)
    return seen


def derived_column(name: str, prefix: str = "") -> Column:
    """Expression of one ratio or profile feature over (optionally prefixed) raw columns."""
    return DERIVED_FORMULAS[name](lambda c: F.col(prefix + c))


def ratio_columns(names: list[str] | None = None) -> dict[str, Column]:
    return {n: derived_column(n) for n in (names or S.RATIO_NAMES)}


def profile_columns() -> dict[str, Column]:
    return {n: derived_column(n) for n in S.PROFILE_NAMES}


def any_missing(columns: list[str]) -> Column:
    """True if any of the columns is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def has_na(columns: list[str] = S.RAW_FEATURES) -> Column:
    """1 if any raw column is missing, else 0."""
    return any_missing(columns).cast("int")


def has_fin(statement_column: str = "ar_revenue") -> Column:
    """Financial statements present: the marker column is neither NULL nor NaN.

    NaN-aware, so it means the same on delivered and on cleaned columns and
    can filter rows at the scan.
    """
    c = F.col(statement_column)
    return c.isNotNull() & ~F.isnan(c)


def no_fin(statement_column: str = "ar_revenue") -> Column:
    """Financial statements absent: the marker column is NULL or NaN."""
    c = F.col(statement_column)
    return c.isNull() | F.isnan(c)


def staff_code(column: str = S.STAFF_RANGE) -> Column:
    """Ordinal code of the staff band by exact text; anything else is NULL."""
    c = F.col(column)
    expr = None
    for text, code in S.STAFF_CODES.items():
        expr = (F.when(c == text, F.lit(code)) if expr is None
                else expr.when(c == text, F.lit(code)))
    return expr.otherwise(F.lit(None).cast("int"))


def staff_key(column: str = S.STAFF_RANGE, sentinel: int = -1) -> Column:
    """Staff code with missing replaced by the sentinel, as duplicate keys use it."""
    return F.coalesce(staff_code(column), F.lit(sentinel))


def add_features(df, ratios: bool = True, profile: bool = True, flags: bool = True,
                 ratio_names: list[str] | None = None):
    """Add flags, ratios and profile features to a company DataFrame in one projection."""
    cols: dict[str, Column] = {}
    if flags:
        cols["has_na"] = has_na()
        cols["has_fin"] = has_fin()
        cols["no_fin"] = no_fin()
    if ratios:
        cols.update(ratio_columns(ratio_names))
    if profile:
        cols.update(profile_columns())
    return df.withColumns(cols)
