"""Tests for lenient casts and type inference, with ANSI mode on and off. All edge-case inputs are synthetic."""

import datetime as dt
import random

import pytest
from pyspark.sql.functions import concat, lit, struct

from lapledger.functions import casts, conversions, inference
from lapledger.runtime.session import create_literal_df
from tests.support import plain_rules
from tests.support.compare import tuples
from tests.support.datasets import ANSI_SETTING, fork_session

EXAMPLES = {
    casts.cast_int: {
        **{
            "007": 7,
            "+7": 7,
            "7.": 7,
            "\t7 ": 7,
            "1.5": 1,
            "-1.9": -1,
            ".5": 0,
            "-.5": 0,
            "0." + "9" * 40: 0,
        },
        **{"2147483647.9": 2147483647, "-2147483648": -2147483648, "0" * 30 + "1": 1},
        **dict.fromkeys(
            [
                "2147483648",
                "1e3",
                "1,234",
                "R",
                "",
                ".",
                "-",
                "7\x7f",
                "7\xa0",
                "\N{FULLWIDTH DIGIT SEVEN}",
            ]
        ),
    },
    casts.cast_double: {
        **{"26.898": 26.898, " 7. ": 7.0, ".5": 0.5, "2.5E-1": 0.25, "1e-999": 0.0},
        **dict.fromkeys(
            [
                "16:44.718",
                "26,898",
                "NaN",
                "Infinity",
                "1e999",
                "9" * 400,
                "1d",
                "0x1p3",
                "e5",
                "1e",
            ]
        ),
    },
    casts.cast_date: {
        "2021": dt.date(2021, 1, 1),
        "2021-3": dt.date(2021, 3, 1),
        " 2020-2-29T whatever\nfollows": dt.date(2020, 2, 29),
        "1582-10-10": dt.date(1582, 10, 10),
        "0001-01-01": dt.date(1, 1, 1),
        **dict.fromkeys(
            [
                "2021-02-30",
                "1500-02-29",
                "0000-01-01",
                "16/09/2012",
                "+2021",
                "02021-01-01",
                "2021-03 x",
            ]
        ),
    },
    casts.cast_timestamp: {
        "1896-12-28": dt.datetime(1896, 12, 28),
        "2024-03-10 2:30": dt.datetime(2024, 3, 10, 2, 30),
        "2024-3-1T1:2:3.123456789": dt.datetime(2024, 3, 1, 1, 2, 3, 123456),
        " 17:05:23 ": dt.datetime(1970, 1, 1, 17, 5, 23),
        "2:05:07.547": dt.datetime(1970, 1, 1, 2, 5, 7, 547000),
        "1:38": dt.datetime(1970, 1, 1, 1, 38),
        **dict.fromkeys(
            [
                "1:38.109",
                "25:61:00",
                "24:00",
                "2024-03-01 01:02:03Z",
                "2024-03-01 1",
                "2024-03 1:2",
                "T1:2",
            ]
        ),
    },
    casts.cast_span: {
        **{
            "26.9": 26_900,
            "1:38": 98_000,
            " 1:38.109": 98_109,
            "2:05:07.547": 7_507_547,
        },
        "999999:59:59.999": 3_599_999_999_999,
        **dict.fromkeys(
            ["1:75.000", "1:2", "1.2345", "-1", "1.", "1234567", "1:00:00:00"]
        ),
    },
    casts.cast_string: {
        "007": "007",
        " a ": " a ",
        "": "",
        " \\N": " \\N",
        "\\n": "\\n",
    },
}


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "legacy"])
def session(awkward_spark, request):
    return fork_session(awkward_spark, {ANSI_SETTING: request.param})


def make_texts_df(spark, texts):
    """Build a DataFrame of strings, repartitioned so that Spark runs generated code instead of constant folding."""
    return create_literal_df(spark, zip(texts), "text string").repartition(2)


def make_mutated_texts(count):
    """Generate fuzz inputs by randomly changing a few characters of the example strings."""
    rng = random.Random(1)
    seeds = [
        text for examples in EXAMPLES.values() for text in examples if len(text) < 40
    ] + ["TRUE", "9223372036854775807"]
    texts = set(seeds)
    while len(texts) < count:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice([*"0123456789-+.: Te\n\x00\x7f", ""])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


@pytest.mark.parametrize("cast", EXAMPLES, ids=lambda cast: cast.__name__)
def test_cast_returns_expected_values(session, cast):
    expected = EXAMPLES[cast] | {None: None, "\\N": None}
    for column in ("text", concat("text", lit(""))):
        assert (
            dict(tuples(make_texts_df(session, expected).select("text", cast(column))))
            == expected
        )


def test_anchor_date_applies_only_to_time_only_values(session):
    df = make_texts_df(session, ["1:38", "1970-01-01 1:38"]).select(
        "text", casts.cast_timestamp("text", dt.date(2024, 5, 6))
    )
    assert dict(tuples(df)) == {
        "1:38": dt.datetime(2024, 5, 6, 1, 38),
        "1970-01-01 1:38": dt.datetime(1970, 1, 1, 1, 38),
    }


def test_conversions_and_inference_match_python_reference(session):
    dtypes = list(plain_rules.CONVERSIONS)
    df = make_texts_df(session, make_mutated_texts(20_000)).selectExpr(
        "text",
        *(conversions.convert("text", dtype) for dtype in dtypes),
        conversions.span_millis("text"),
    )
    df = df.selectExpr(
        "*", f"{inference.compatible_types_mask('text')} AS fits"
    ).selectExpr("*", inference.narrowest_type("fits"))
    for text, *values, duration_ms, _, inferred_type in tuples(df):
        assert values == [plain_rules.convert(text, dtype) for dtype in dtypes], repr(
            text
        )
        assert (duration_ms, inferred_type) == (
            plain_rules.to_duration_ms(text),
            plain_rules.infer_type([text]),
        ), repr(text)


def test_infers_narrowest_type_compatible_with_all_values(session):
    expected = {
        ("007", "-1", None): "int",
        ("1", "3000000000"): "bigint",
        ("1", " 2"): "double",
        ("1", "9" * 20): "double",
        ("2021-02-03",): "date",
        ("2021-02-03", "2021", "17:05"): "timestamp",
        ("2021-02-03", "2021-02-30"): "string",
        ("True", "FALSE"): "boolean",
        ("1", "true"): "string",
        ("1", "\\N"): "string",
        (None,): "string",
    }
    cells_df = create_literal_df(
        session,
        [(i, cell) for i, column in enumerate(expected) for cell in column],
        "i int, text string",
    )
    masks_df = (
        cells_df.selectExpr("i", f"{inference.compatible_types_mask('text')} AS fits")
        .groupBy("i")
        .agg({"fits": "bit_and"})
    )
    inferred_df = masks_df.toDF("i", "fits").selectExpr(
        "i", inference.narrowest_type("fits")
    )
    assert dict(tuples(inferred_df)) == dict(enumerate(expected.values()))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_accept_numeric_columns(spark, ansi):
    cases = {
        "7": (7, 7.0),
        "3000000000L": (None, 3e9),
        "1.5D": (1, 1.5),
        "-1.9BD": (-1, -1.9),
        "0.00000001BD": (0, 1e-8),
        "12345678.5D": (12345678, 12345678.5),
        "float(2147483520)": (2147483520, 2147483520.0),
        "3e9": (None, 3e9),
        "double('NaN')": (None, None),
        "double('-Infinity')": (None, None),
        "DATE '2021-02-03'": (None, None),
    }
    exprs = [f"{value} AS c{i}" for i, value in enumerate(cases)]
    df = fork_session(spark, {ANSI_SETTING: ansi}).range(1).selectExpr(*exprs)
    actual_df = df.select(
        [
            struct(casts.cast_int(name), casts.cast_double(df[name]))
            for name in df.columns
        ]
    )
    assert list(actual_df.first()) == list(cases.values())
