"""Spark jobs against their reference SQL on the small data sets."""

from __future__ import annotations

import os

import pytest

from riskloom.plans import ( 
                             groups_sql,
                             scores
                            )

from .oracle import assert_same, duck


def test_leakage_check_matches_sql(spark, sf01):
    assert_same(scores.fold_leakage_check(spark, sf01),
                duck(sf01, groups_sql.SQL["fold_leakage_check"]))
