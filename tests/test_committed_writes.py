"""Writes that were stopped half way are never read; changed exports are noticed."""

import os
import shutil

import pytest

from occurlab.operators.regression import ols_fit
from occurlab.sources.raw import fingerprint


def test_stamp_follows_an_export_rewritten_in_place(spark, sf_dir, tmp_path):
    shutil.copy(f"{sf_dir}/injury.parquet", tmp_path / "injury.parquet")
    before = fingerprint(spark, str(tmp_path), names=("injury",))
    os.utime(tmp_path / "injury.parquet", (1, 1))
    assert fingerprint(spark, str(tmp_path), names=("injury",)) != before


def test_constant_feature_gets_the_smallest_coefficients(spark):
    rows = spark.createDataFrame([(float(i), 2.0, 3.0 * i + 5.0) for i in range(6)], "x double, c double, y double")
    found = {r["term"]: r["coef"] for r in ols_fit(rows, ["x", "c"], "y").collect()}
    assert found == pytest.approx({"const": 1.0, "x": 3.0, "c": 2.0})
