"""Column roles, table schemas and the shipped presets.

Every operator takes its column names as arguments; the lists here are the
defaults for the company default-risk tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = "record_id"
LABEL = "default_12m"

# Income-statement items, in delivered order.
INCOME_ITEMS = [
    "ar_revenue", "ar_total_expenses", "ar_sale_cost", "ar_selling_expenses",
    "ar_management_expenses", "ar_sale_profit", "ar_balance_of_rvns_and_expns",
    "ar_profit_before_tax", "ar_taxes", "ar_other_profit_and_losses", "ar_net_profit",
]
# Balance-sheet items, in delivered order.
BALANCE_ITEMS = [
    "ab_immobilized_assets", "ab_mobile_current_assets", "ab_inventory",
    "ab_accounts_receivable", "ab_other_current_assets", "ab_cash_and_securities",
    "ab_losses", "ab_own_capital", "ab_borrowed_capital", "ab_long_term_liabilities",
    "ab_short_term_borrowing", "ab_accounts_payable", "ab_other_borrowings",
]
AGES = ["bus_age", "ogrn_age", "adr_actual_age", "head_actual_age", "cap_actual_age"]
STAFF_RANGE = "ul_staff_range"
LEGAL_ITEMS = ["ul_capital_sum", "ul_founders_cnt", "ul_branch_cnt",
               "ul_strategic_flg", "ul_systematizing_flg"]

STATEMENT_ITEMS = INCOME_ITEMS + BALANCE_ITEMS
#: The 34 numeric raw features.
NUMERIC_RAW = STATEMENT_ITEMS + AGES + LEGAL_ITEMS
#: The 35 raw features (all delivered columns but the id and the label).
RAW_FEATURES = STATEMENT_ITEMS + AGES + [STAFF_RANGE] + LEGAL_ITEMS

#: Ratio names r_1_a..r_31_a; there is no r_14_a.
RATIO_NAMES = [f"r_{i}_a" for i in range(1, 32) if i != 14]
PROFILE_NAMES = ["n_1", "n_2"]
DERIVED_NAMES = RATIO_NAMES + PROFILE_NAMES

#: Staff-size bands and their ordinal codes, as delivered text.
STAFF_CODES = {"[1-100]": 1, "(100-500]": 2, "> 500": 3}


def company_schema(with_label: bool) -> T.StructType:
    """Explicit schema of a delivered company table."""
    fields = [T.StructField(ID, T.LongType(), False)]
    for name in RAW_FEATURES:
        kind = T.StringType() if name == STAFF_RANGE else T.DoubleType()
        fields.append(T.StructField(name, kind, True))
    if with_label:
        fields.append(T.StructField(LABEL, T.IntegerType(), False))
    return T.StructType(fields)


# ---------------------------------------------------------------- presets
#: Model inputs of the statements preset, in configured order.
STATEMENT_INPUTS = [
    "ul_capital_sum", "ul_founders_cnt", "ogrn_age", "ab_other_current_assets",
    "ab_cash_and_securities", "ab_own_capital", "adr_actual_age", "r_25_a",
    "ab_inventory", "r_1_a", "ab_other_borrowings", "r_2_a", "ar_profit_before_tax",
    "ar_balance_of_rvns_and_expns", "r_26_a",
]
#: Model inputs of the no-statements preset.
NO_STATEMENT_INPUTS = ["ul_capital_sum", "ul_founders_cnt", "ogrn_age", "adr_actual_age"]
#: Continuous inputs of the forest preset: 33 raw numeric columns and r_1_a..r_27_a.
FOREST_CONTINUOUS = [c for c in NUMERIC_RAW if c != "ul_systematizing_flg"] + [
    r for r in RATIO_NAMES if int(r.split("_")[1]) <= 27
]

TRAIN_SEEDS = [45657, 45667, 45677]
N_FOLDS = 5
FOLD_SEED = 1

STATEMENTS_CUTOFF = 0.05
NO_STATEMENTS_CUTOFF = 0.1015
FOREST_CUTOFF = 0.06
BASELINE_CUTOFF = 0.06

#: Boosting settings shared by the boosted presets.
FOREST = {"num_trees": 120, "max_depth": 15, "impurity": "gini"}

#: Seeds of the stored runs, in the order of their per-seed score arrays.
RUN_SEEDS = TRAIN_SEEDS
