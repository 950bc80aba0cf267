"""Dense parity numbering against an independent pandas computation."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from riskloom import schema as S
from riskloom.plans.groups import group_duplicates_dense_parity


def pandas_ratios(x: pd.DataFrame) -> pd.DataFrame:
    with np.errstate(divide="ignore", invalid="ignore"):
        tl = x.ab_long_term_liabilities + x.ab_other_borrowings + x.ab_short_term_borrowing
        ta = x.ab_own_capital + x.ab_borrowed_capital
        cl = x.ab_short_term_borrowing + x.ab_accounts_payable + x.ab_other_borrowings
        rev = x.ar_revenue
        out = {
            "r_1_a": rev / (x.ab_accounts_receivable / 12), "r_2_a": x.ar_sale_cost / (x.ab_inventory / 12),
            "r_3_a": x.ar_selling_expenses / (x.ar_total_expenses / 12), "r_4_a": rev / ta - tl,
            "r_5_a": rev / (x.ab_immobilized_assets / 12),
            "r_6_a": rev / (x.ab_mobile_current_assets + x.ab_cash_and_securities),
            "r_7_a": x.ar_sale_profit / rev, "r_8_a": x.ar_profit_before_tax / rev,
            "r_9_a": x.ar_net_profit / rev, "r_10_a": x.ab_short_term_borrowing / cl,
            "r_11_a": x.ab_accounts_payable / cl, "r_12_a": x.ab_inventory / rev,
            "r_13_a": x.ab_long_term_liabilities / rev, "r_15_a": x.ar_taxes / rev,
            "r_16_a": x.ab_inventory / x.ab_borrowed_capital,
            "r_17_a": x.ab_inventory / x.ab_mobile_current_assets,
            "r_18_a": x.ab_inventory / x.ab_accounts_payable,
            "r_19_a": x.ab_accounts_receivable / (x.ab_cash_and_securities + x.ab_accounts_receivable),
            "r_20_a": x.ab_cash_and_securities / x.ab_borrowed_capital,
            "r_21_a": x.ab_cash_and_securities / x.ab_short_term_borrowing,
            "r_22_a": x.ab_cash_and_securities / (x.ab_short_term_borrowing + x.ab_accounts_payable),
            "r_23_a": x.ab_cash_and_securities / cl, "r_24_a": x.ar_profit_before_tax / x.ar_net_profit,
            "r_25_a": tl / ta, "r_26_a": (x.ab_accounts_receivable + x.ab_cash_and_securities) / ta,
            "r_27_a": x.ab_mobile_current_assets / x.ab_short_term_borrowing,
            "r_28_a": (x.ab_mobile_current_assets - x.ab_inventory) / x.ab_short_term_borrowing,
            "r_29_a": x.ar_sale_profit / ta,
            "r_30_a": rev / (x.ab_accounts_receivable + x.ab_cash_and_securities),
            "r_31_a": rev / (x.ab_accounts_receivable + x.ab_cash_and_securities + x.ab_inventory),
            "n_1": x.ogrn_age ** 2 - x.adr_actual_age ** 2,
            "n_2": x.ul_capital_sum / x.ul_founders_cnt,
        }
    return pd.DataFrame(out, index=x.index)


def test_dense_parity_matches_pandas(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    tr = pd.read_parquet(os.path.join(data, "company_train.parquet")).drop_duplicates("record_id")
    te = pd.read_parquet(os.path.join(data, "company_test.parquet")).drop_duplicates("record_id")
    frames = []
    for flag, t in ((0, tr), (1, te)):
        x = t[[S.ID] + S.RAW_FEATURES].copy()
        x = pd.concat([x, (x.ar_revenue.notna()).astype(int).rename("has_fin"), pandas_ratios(x)],
                      axis=1)
        x["test_flg"] = flag
        frames.append(x)
    df = pd.concat(frames, ignore_index=True)
    staff = df[S.STAFF_RANGE].astype(object)
    for text, code in S.STAFF_CODES.items():
        staff = staff.where(df[S.STAFF_RANGE] != text, code)
    df[S.STAFF_RANGE] = staff
    key = [c for c in df.columns if c != S.ID]
    expected = df.fillna(-1).groupby(key, sort=True).ngroup()
    want = dict(zip(zip(df.test_flg, df[S.ID]), expected))
    got = {(r["test_flg"], r["record_id"]): r["duplicates_group"]
           for r in group_duplicates_dense_parity(spark, data).collect()}
    assert got == want
