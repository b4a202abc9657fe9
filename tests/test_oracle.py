"""Queries compared with independent DuckDB SQL over the same tables."""

import pytest

from scrubkit.plans import census
from tests.conftest import data_dir
from tests.helpers import assert_same, duck


def test_text_missing_profile(spark):
    folder = data_dir("odd")
    got = census.profile_missing(spark, folder)
    text = got.where("column in ('interview_date','workclass','education','marital_status','occupation',"
                     "'relationship','race','sex','capital_gain','native_country','income','notes')")
    assert_same(text, duck(folder, census.TEXT_MISSING_SQL, ["census_records"]))
