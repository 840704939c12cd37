"""Tests for parsing and validating slice arguments and saved paths."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cubeyard import selection
from cubeyard.selection import (
    NATIONAL_TERRITORY,
    Format,
    Periods,
    Precision,
    Selection,
    Territory,
)


@pytest.mark.parametrize("table", [None, [], [101, 102], "abc", -1, 1.5])
def test_requires_exactly_one_table(table):
    with pytest.raises(ValueError, match="exactly one"):
        selection.parse_table_id(table)


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        ("last", Periods("last", 1)),
        (None, Periods("last", 1)),
        ("all", Periods()),
        ({"last": 12}, Periods("last", 12)),
        ({"first": "3"}, Periods("first", 3)),
        (
            ["2014", "201401-201412"],
            Periods(ranges=(("2014", "2014"), ("201401", "201412"))),
        ),
    ],
)
def test_parses_valid_periods(period, expected):
    assert selection.parse_periods(period) == expected


@pytest.mark.parametrize(
    "period",
    [
        {"last": 1, "first": 1},
        {"latest": 1},
        {"last": 0},
        "jan2014",
        "2014-201412",
        ["all", "2014"],
    ],
)
def test_rejects_invalid_periods(period):
    with pytest.raises(ValueError, match="period"):
        selection.parse_periods(period)


def test_rejects_non_string_period_code():
    with pytest.raises(TypeError):
        selection.parse_periods(2014)


@pytest.mark.parametrize(
    ("geo", "geo_filter", "expected"),
    [
        (None, None, [NATIONAL_TERRITORY]),
        ("City", 5002704, [Territory("n6", ("5002704",))]),
        ("City", [["007", 7]], [Territory("n6", ("007", "7"))]),
        ("City", {"State": 50}, [Territory("n6", ("50",), "n3")]),
        ("State", [("Region", [3])], [Territory("n3", ("3",), "n2")]),
        ("City", {"State": "all"}, [Territory("n6")]),
        (
            ["State", "City"],
            {"State": 3, "City": 7},
            [Territory("n3", ("3",)), Territory("n6", ("7",))],
        ),
        (
            ["State", "City"],
            [{"Region": 3}],
            [Territory("n3", ("3",), "n2"), Territory("n6")],
        ),
        (["Brazil", "State"], None, [NATIONAL_TERRITORY, Territory("n3")]),
    ],
)
def test_pairs_geo_filters_with_levels_by_position(geo, geo_filter, expected):
    assert list(selection.parse_territories(geo, geo_filter)) == expected


@pytest.mark.parametrize(
    ("geo", "geo_filter", "message"),
    [
        (["state", "City", "Town"], None, r"\['state', 'Town'\]"),
        ("State", [1, 2], "too many"),
        ("State", {"City": 1}, "finer"),
        ("State", {"Regoin": 1}, "Regoin"),
        ("City", [{"State": 1, "Region": 2}], "one level"),
    ],
)
def test_rejects_invalid_territories(geo, geo_filter, message):
    with pytest.raises(ValueError, match=message):
        selection.parse_territories(geo, geo_filter)


def test_applies_each_category_filter_and_defaults_to_all():
    categories = selection.parse_categories(["c1", "c2", "c3"], [[1], 2])
    assert categories == {"c1": ("1",), "c2": ("2",), "c3": None}


@pytest.mark.parametrize(
    ("classific", "category", "error"),
    [
        ("c1", [[1], [2]], ValueError),
        (["c1", "c1"], None, ValueError),
        ("c1", 1, TypeError),
    ],
)
def test_rejects_invalid_categories(classific, category, error):
    with pytest.raises(error):
        selection.parse_categories(classific, category)


def test_logs_ignored_arguments(caplog):
    assert selection.parse_categories("all", "all") is None
    assert not caplog.text
    assert selection.parse_territories("Brazil", [1, 2]) == (NATIONAL_TERRITORY,)
    assert selection.parse_categories("all", [[1]]) is None
    assert "geo_filter is ignored" in caplog.text
    assert "category is ignored" in caplog.text


@pytest.mark.parametrize("digits", [10, -1, "Max", 1.5, {"1": 12}])
def test_invalid_digits_warn_and_fall_back_to_default(digits):
    with pytest.warns(UserWarning, match="digits"):
        assert selection.parse_precision(digits) == Precision()


def test_zero_digits_do_not_fall_back_to_default():
    assert selection.parse_precision(0) == Precision(0)


def test_invalid_format_warns_and_invalid_header_raises():
    with pytest.warns(UserWarning, match="format"):
        assert selection.parse_format(5) == Format.CODES_AND_NAMES
    with pytest.raises(TypeError):
        selection.parse_header("yes")


PATH_PAIRS = [
    "t/101",
    "n6/in%20n3%203,8",
    "p/last 12",
    "v/2,4",
    "c1/0",
    "c2/all",
    "f/u",
    "h/n",
    "d/v4 1",
]


@settings(deadline=None)
@given(st.permutations(PATH_PAIRS))
def test_path_parsing_is_order_independent(pairs):
    assert selection.parse_path("/" + "/".join(pairs)) == Selection(
        table_id=101,
        variables=("2", "4"),
        periods=Periods("last", 12),
        territories=(Territory("n6", ("3", "8"), "n3"),),
        categories={"c1": ("0",), "c2": None},
        header=False,
        format=Format.TERRITORY_CODES_AND_NAMES,
        precision=Precision(by_variable={"4": 1}),
    )


def test_minimal_path_defaults_classifications_to_total():
    assert selection.parse_path("/t/7") == Selection(7, categories={})


@pytest.mark.parametrize(
    "path",
    [
        "",
        "t/1",
        "/t/1/",
        "/T/1",
        "/t/1\n",
        "/n1/1",
        "/t/1/t/1",
        "/t/1/x/1",
        "/t/1/n99/1",
        "/t/1/n3/in n6 1",
    ],
)
def test_rejects_invalid_paths(path):
    with pytest.raises(ValueError):
        selection.parse_path(path)


def test_rejects_multiple_paths():
    with pytest.raises(TypeError):
        selection.parse_path(["/t/1", "/t/2"])
