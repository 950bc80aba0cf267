"""Reference SQL (DuckDB dialect) stating what the feature jobs return.

Each constant reads the delivered tables as views named ``company_train`` and
``company_test`` and is compared with the Spark job in the test suite.
"""

from __future__ import annotations

from riskloom import schema as S


def sql_div(n: str, d: str) -> str:
    """IEEE-style division: x/0 signed infinity, 0/0 and NULL operands NULL."""
    return (f"(CASE WHEN ({n}) IS NULL OR ({d}) IS NULL THEN NULL "
            f"WHEN ({d}) <> 0 THEN (CASE WHEN isnan(({n}) / ({d})) THEN NULL "
            f"ELSE ({n}) / ({d}) END) "
            f"WHEN ({n}) > 0 THEN 'inf'::DOUBLE WHEN ({n}) < 0 THEN '-inf'::DOUBLE "
            f"ELSE NULL END)")


_TL = "(ab_long_term_liabilities + ab_other_borrowings + ab_short_term_borrowing)"
_TA = "(ab_own_capital + ab_borrowed_capital)"
_CL = "(ab_short_term_borrowing + ab_accounts_payable + ab_other_borrowings)"
_FCA = "(ab_mobile_current_assets - ab_inventory)"

#: The 30 ratio definitions in SQL.
RATIO_SQL = {
    "r_1_a": sql_div("ar_revenue", "ab_accounts_receivable / 12"),
    "r_2_a": sql_div("ar_sale_cost", "ab_inventory / 12"),
    "r_3_a": sql_div("ar_selling_expenses", "ar_total_expenses / 12"),
    "r_4_a": f"({sql_div('ar_revenue', _TA)} - {_TL})",
    "r_5_a": sql_div("ar_revenue", "ab_immobilized_assets / 12"),
    "r_6_a": sql_div("ar_revenue", "ab_mobile_current_assets + ab_cash_and_securities"),
    "r_7_a": sql_div("ar_sale_profit", "ar_revenue"),
    "r_8_a": sql_div("ar_profit_before_tax", "ar_revenue"),
    "r_9_a": sql_div("ar_net_profit", "ar_revenue"),
    "r_10_a": sql_div("ab_short_term_borrowing", _CL),
    "r_11_a": sql_div("ab_accounts_payable", _CL),
    "r_12_a": sql_div("ab_inventory", "ar_revenue"),
    "r_13_a": sql_div("ab_long_term_liabilities", "ar_revenue"),
    "r_15_a": sql_div("ar_taxes", "ar_revenue"),
    "r_16_a": sql_div("ab_inventory", "ab_borrowed_capital"),
    "r_17_a": sql_div("ab_inventory", "ab_mobile_current_assets"),
    "r_18_a": sql_div("ab_inventory", "ab_accounts_payable"),
    "r_19_a": sql_div("ab_accounts_receivable", "ab_cash_and_securities + ab_accounts_receivable"),
    "r_20_a": sql_div("ab_cash_and_securities", "ab_borrowed_capital"),
    "r_21_a": sql_div("ab_cash_and_securities", "ab_short_term_borrowing"),
    "r_22_a": sql_div("ab_cash_and_securities", "ab_short_term_borrowing + ab_accounts_payable"),
    "r_23_a": sql_div("ab_cash_and_securities", _CL),
    "r_24_a": sql_div("ar_profit_before_tax", "ar_net_profit"),
    "r_25_a": sql_div(_TL, _TA),
    "r_26_a": sql_div("ab_accounts_receivable + ab_cash_and_securities", _TA),
    "r_27_a": sql_div("ab_mobile_current_assets", "ab_short_term_borrowing"),
    "r_28_a": sql_div(_FCA, "ab_short_term_borrowing"),
    "r_29_a": sql_div("ar_sale_profit", _TA),
    "r_30_a": sql_div("ar_revenue", "ab_accounts_receivable + ab_cash_and_securities"),
    "r_31_a": sql_div("ar_revenue",
                      "ab_accounts_receivable + ab_cash_and_securities + ab_inventory"),
}
PROFILE_SQL = {
    "n_1": "(ogrn_age * ogrn_age - adr_actual_age * adr_actual_age)",
    "n_2": sql_div("ul_capital_sum", "ul_founders_cnt"),
}


def _clean_cols() -> str:
    cols = ["record_id"]
    for c in S.RAW_FEATURES:
        cols.append(c if c == S.STAFF_RANGE
                    else f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS {c}")
    return ", ".join(cols)


#: Distinct records of both tables, NaN read as missing, tagged by dataset.
RECORDS_CTE = f"""
recs AS (
  SELECT 'train' AS dataset, {_clean_cols()}, default_12m
  FROM (SELECT DISTINCT * FROM company_train)
  UNION ALL
  SELECT 'test' AS dataset, {_clean_cols()}, CAST(NULL AS INTEGER) AS default_12m
  FROM (SELECT DISTINCT * FROM company_test)
)"""

_HAS_NA = "CAST(" + " OR ".join(f"{c} IS NULL" for c in S.RAW_FEATURES) + " AS INTEGER)"

MISSING_FLAGS = f"""WITH {RECORDS_CTE}
SELECT dataset, record_id, {_HAS_NA} AS has_na,
       ar_revenue IS NOT NULL AS has_fin, ar_revenue IS NULL AS no_fin
FROM recs"""

FINANCIAL_RATIOS = f"""WITH {RECORDS_CTE}
SELECT dataset, record_id, {', '.join(f'{v} AS {k}' for k, v in RATIO_SQL.items())}
FROM recs"""

PROFILE_FEATURES = f"""WITH {RECORDS_CTE}
SELECT dataset, record_id, {', '.join(f'{v} AS {k}' for k, v in PROFILE_SQL.items())}
FROM recs"""

RATIOS_WITHOUT_INFINITY = f"""WITH {RECORDS_CTE}
SELECT dataset, record_id, {', '.join(
    f"(CASE WHEN isinf({v}) THEN 0.0 ELSE {v} END) AS {k}" for k, v in RATIO_SQL.items())}
FROM recs"""

STATEMENT_SEGMENT_ROWS = f"""WITH {RECORDS_CTE}
SELECT dataset, record_id FROM recs WHERE ar_revenue IS NOT NULL"""

ENCODE_STAFF_BAND = f"""WITH {RECORDS_CTE}
SELECT dataset, record_id,
  CASE ul_staff_range WHEN '[1-100]' THEN 1 WHEN '(100-500]' THEN 2 WHEN '> 500' THEN 3
       ELSE NULL END::INTEGER AS staff_code,
  COALESCE(CASE ul_staff_range WHEN '[1-100]' THEN 1 WHEN '(100-500]' THEN 2
           WHEN '> 500' THEN 3 ELSE NULL END, -1)::INTEGER AS staff_key
FROM recs"""

STACK_TRAIN_TEST = f"""WITH {RECORDS_CTE}
SELECT CASE WHEN dataset = 'test' THEN 1 ELSE 0 END::INTEGER AS test_flg, record_id, default_12m
FROM recs"""

_INCOMPLETE = " OR ".join([f"{c} IS NULL" for c in S.RAW_FEATURES + [S.LABEL]]
                          + [f"{v} IS NULL" for v in {**RATIO_SQL, **PROFILE_SQL}.values()])

DROP_INCOMPLETE_ROWS = f"""WITH {RECORDS_CTE}
SELECT record_id, default_12m FROM recs WHERE dataset = 'train' AND NOT ({_INCOMPLETE})"""

KEEP_INCOMPLETE_ROWS = f"""WITH {RECORDS_CTE}
SELECT record_id, default_12m FROM recs WHERE dataset = 'train' AND ({_INCOMPLETE})"""

DEFAULT_RATE_BY_STAFF_BAND = f"""WITH {RECORDS_CTE},
t AS (SELECT ul_staff_range AS staff_band, ar_revenue IS NOT NULL AS has_fin, default_12m,
             {RATIO_SQL['r_25_a']} AS r FROM recs WHERE dataset = 'train')
SELECT staff_band, has_fin, count(*) AS records,
       count(*) FILTER (WHERE default_12m = 1) AS defaults,
       CASE WHEN isnan(quantile_cont(r, 0.5)) THEN NULL ELSE quantile_cont(r, 0.5) END
         AS median_r_25_a
FROM t GROUP BY staff_band, has_fin"""

_STMT_INPUTS_SQL = ", ".join(
    f"(round_even(({RATIO_SQL.get(c, c)}) * 1000000.0, 0) / 1000000.0) AS {c}"
    for c in S.STATEMENT_INPUTS)

ROUND_MODEL_INPUTS = f"""WITH {RECORDS_CTE}
SELECT dataset, record_id, {_STMT_INPUTS_SQL} FROM recs"""

SELECT_MODEL_INPUTS = f"""WITH {RECORDS_CTE}
SELECT dataset, record_id,
  {', '.join(f'({RATIO_SQL.get(c, c)}) AS {c}' for c in S.STATEMENT_INPUTS)},
  default_12m AS target
FROM recs WHERE ar_revenue IS NOT NULL"""

RENAME_CAST_FEATURES = f"""WITH {RECORDS_CTE}
SELECT dataset, record_id, ogrn_age AS registration_age, adr_actual_age AS address_age,
  CASE WHEN ar_revenue IS NOT NULL THEN 1.0 ELSE 0.0 END AS has_fin,
  CAST({_HAS_NA} AS DOUBLE) AS has_na
FROM recs"""

SQL = {
    "missing_flags": MISSING_FLAGS,
    "financial_ratios": FINANCIAL_RATIOS,
    "profile_features": PROFILE_FEATURES,
    "ratios_without_infinity": RATIOS_WITHOUT_INFINITY,
    "statement_segment_rows": STATEMENT_SEGMENT_ROWS,
    "encode_staff_band": ENCODE_STAFF_BAND,
    "stack_train_test": STACK_TRAIN_TEST,
    "drop_incomplete_rows": DROP_INCOMPLETE_ROWS,
    "keep_incomplete_rows": KEEP_INCOMPLETE_ROWS,
    "default_rate_by_staff_band": DEFAULT_RATE_BY_STAFF_BAND,
    "round_model_inputs": ROUND_MODEL_INPUTS,
    "select_model_inputs": SELECT_MODEL_INPUTS,
    "rename_cast_features": RENAME_CAST_FEATURES,
}

#: Raw columns each ratio reads.
_RATIO_INPUTS = {
    "r_1_a": ["ar_revenue", "ab_accounts_receivable"], "r_2_a": ["ar_sale_cost", "ab_inventory"],
    "r_3_a": ["ar_selling_expenses", "ar_total_expenses"],
    "r_4_a": ["ar_revenue", "ab_own_capital", "ab_borrowed_capital", "ab_long_term_liabilities",
              "ab_other_borrowings", "ab_short_term_borrowing"],
    "r_5_a": ["ar_revenue", "ab_immobilized_assets"],
    "r_6_a": ["ar_revenue", "ab_mobile_current_assets", "ab_cash_and_securities"],
    "r_7_a": ["ar_sale_profit", "ar_revenue"], "r_8_a": ["ar_profit_before_tax", "ar_revenue"],
    "r_9_a": ["ar_net_profit", "ar_revenue"],
    "r_10_a": ["ab_short_term_borrowing", "ab_accounts_payable", "ab_other_borrowings"],
    "r_11_a": ["ab_accounts_payable", "ab_short_term_borrowing", "ab_other_borrowings"],
    "r_12_a": ["ab_inventory", "ar_revenue"], "r_13_a": ["ab_long_term_liabilities", "ar_revenue"],
    "r_15_a": ["ar_taxes", "ar_revenue"], "r_16_a": ["ab_inventory", "ab_borrowed_capital"],
    "r_17_a": ["ab_inventory", "ab_mobile_current_assets"],
    "r_18_a": ["ab_inventory", "ab_accounts_payable"],
    "r_19_a": ["ab_accounts_receivable", "ab_cash_and_securities"],
    "r_20_a": ["ab_cash_and_securities", "ab_borrowed_capital"],
    "r_21_a": ["ab_cash_and_securities", "ab_short_term_borrowing"],
    "r_22_a": ["ab_cash_and_securities", "ab_short_term_borrowing", "ab_accounts_payable"],
    "r_23_a": ["ab_cash_and_securities", "ab_short_term_borrowing", "ab_accounts_payable",
               "ab_other_borrowings"],
    "r_24_a": ["ar_profit_before_tax", "ar_net_profit"],
    "r_25_a": ["ab_long_term_liabilities", "ab_other_borrowings", "ab_short_term_borrowing",
               "ab_own_capital", "ab_borrowed_capital"],
    "r_26_a": ["ab_accounts_receivable", "ab_cash_and_securities", "ab_own_capital",
               "ab_borrowed_capital"],
    "r_27_a": ["ab_mobile_current_assets", "ab_short_term_borrowing"],
    "r_28_a": ["ab_mobile_current_assets", "ab_inventory", "ab_short_term_borrowing"],
    "r_29_a": ["ar_sale_profit", "ab_own_capital", "ab_borrowed_capital"],
    "r_30_a": ["ar_revenue", "ab_accounts_receivable", "ab_cash_and_securities"],
    "r_31_a": ["ar_revenue", "ab_accounts_receivable", "ab_cash_and_securities", "ab_inventory"],
}


def _anomaly_row(name: str) -> str:
    miss = " OR ".join(f"{c} IS NULL" for c in _RATIO_INPUTS[name])
    v = RATIO_SQL[name]
    return f"""SELECT '{name}' AS ratio,
  count(*) FILTER (WHERE NOT ({miss}) AND {v} = 'inf'::DOUBLE) AS pos_inf,
  count(*) FILTER (WHERE NOT ({miss}) AND {v} = '-inf'::DOUBLE) AS neg_inf,
  count(*) FILTER (WHERE NOT ({miss}) AND {v} IS NULL) AS zero_over_zero,
  count(*) FILTER (WHERE {miss}) AS missing_operand,
  count(*) FILTER (WHERE NOT ({miss}) AND {v} IS NOT NULL AND NOT isinf({v})) AS finite
FROM recs"""


RATIO_ANOMALY_COUNTS = f"WITH {RECORDS_CTE}\n" + "\nUNION ALL\n".join(
    _anomaly_row(n) for n in RATIO_SQL)

INGEST_COMPANY_FILES = f"""SELECT 'train' AS dataset, {_clean_cols()}, default_12m FROM company_train
UNION ALL
SELECT 'test' AS dataset, {_clean_cols()}, CAST(NULL AS INTEGER) AS default_12m FROM company_test"""

SQL.update({
    "ratio_anomaly_counts": RATIO_ANOMALY_COUNTS,
    "ingest_company_files": INGEST_COMPANY_FILES,
})
