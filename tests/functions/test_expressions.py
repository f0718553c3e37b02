"""Tests for column expressions on labels, ages, codes and names."""

from pyspark.sql import functions as F

from casetide.functions.cases import age_band, recode
from casetide.functions.columns import (
    first_matching_condition_name,
    map_lookup,
    matching_condition_names,
)
from casetide.functions.text import normalize_name, zero_pad
from casetide.rules import Vocabulary
from tests.builders import make_df
from tests.support import values


def assert_maps(spark, schema, expression, expected):
    df = make_df(spark, schema, [(value,) for value in expected])
    assert dict(zip(expected, values(df, expression))) == expected


def test_recode_is_case_insensitive(spark):
    recoded = recode(F.col("label"), Vocabulary({"Asintomático": "None"}, fallback="?"))
    expected = {
        "ASINTOMÁTICO": "None",
        "asintomático": "None",
        "asintomatico": "?",
        None: "?",
    }
    assert_maps(spark, "label string", recoded, expected)


def test_out_of_range_ages_are_clamped_to_nearest_band(spark):
    expected = {-1.0: 0, 0.0: 0, 9.99: 0, 10.0: 10, 79.9: 70, 80.0: 80, 2.0**31: 80}
    assert_maps(spark, "edad_anios double", age_band(), expected)


def test_codes_are_padded_without_truncation(spark):
    expected = {
        "5001": "05001",
        "": "00000",
        "05001": "05001",
        "050012": "050012",
        None: None,
    }
    assert_maps(spark, "code string", zero_pad(F.col("code"), 5), expected)


def test_normalize_name_uppercases_trims_and_strips_accents(spark):
    expected = {" Peñón ": "PENON", "Peñón": "PENON", "a  b": "A  B", None: None}
    assert_maps(spark, "name string", normalize_name(F.col("name")), expected)


def test_null_condition_is_treated_as_false(spark):
    conditions = {"large": F.col("n") > 5, "even": F.col("n") % 2 == 0}
    first_match = first_matching_condition_name(conditions, otherwise="neither")
    assert_maps(
        spark,
        "n int",
        first_match,
        {8: "large", 2: "even", 1: "neither", None: "neither"},
    )
    assert_maps(
        spark,
        "n int",
        matching_condition_names(conditions),
        {8: ["large", "even"], None: []},
    )


def test_map_lookup_returns_null_for_unknown_keys(spark):
    assert_maps(
        spark,
        "n int",
        map_lookup({1: "one"}, F.col("n")),
        {1: "one", 2: None, None: None},
    )
    assert_maps(spark, "n int", map_lookup({}, F.col("n")), {1: None})
