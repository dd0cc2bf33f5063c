"""Unit tests for the date, text and numeric column expressions."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallymart.functions.dates import date_shape, parse_date
from tallymart.functions.numbers import apply_share, rounded_ratio
from tallymart.functions.text import (
    EXACT_DECIMAL_TYPE,
    clean_header,
    digits_only,
    fold_name,
    parse_exact_number,
    parse_integer,
    parse_number,
)
from tests.support.compare import round_half_up

CASES = {
    parse_date: {
        "2024-04-03": date(2024, 4, 3),
        "3/4/2024": date(2024, 4, 3),
        "03/04/2024": date(2024, 4, 3),
        "29/2/2000": date(2000, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "31/12/9999": date(9999, 12, 31),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "31/2/2024",
                "29/2/1900",
                "0/1/2024",
                "4/26/2024",
                "0000-01-01",
                "1/1/0000",
                "2024-1-5",
            ]
        ),
        **dict.fromkeys(
            [
                "5/1/24",
                "2024-01-05 00:00:00",
                "2024-01-05\n",
                " 3/4/2024",
                "２０２４-01-05",
                "",
                None,
            ]
        ),
    },
    date_shape: {
        "2024-13-45": "iso",
        "31/2/2024": "day_first",
        "2024-01-05\n": "other",
        "": "other",
        None: "missing",
    },
    parse_integer: {
        "12": 12,
        "  +012 ": 12,
        "0" * 30 + "7": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            [
                "2147483648",
                "12.0",
                "1e2",
                "\t12",
                "12\n",
                "1 2",
                "-",
                "１２",
                "box",
                "",
                None,
            ]
        ),
    },
    parse_number: {
        " -1.50 ": -1.5,
        "0.0000001234567891234": 1.234567891234e-07,
        "0.0000000000000005": 5e-16,
        **dict.fromkeys(
            ["1234567890123456", "1,5", "1.", ".5", "1e3", "NaN", "1\n", "", None]
        ),
    },
    parse_exact_number: {
        "0.0000000000000005": Decimal("0.000000000000001"),
        "-100.00000000000000000070": Decimal("-100.000000000000001"),
        "100.00000000000000000000": Decimal(100),
        " -1.50 ": Decimal("-1.5"),
        "+999999999999999.99": Decimal("999999999999999.99"),
        "0.00499999999999999999": Decimal("0.004999999999999"),
        **dict.fromkeys(
            ["1234567890123456", "1,5", "1.", ".5", "1e3", "NaN", "1\n", "", None]
        ),
    },
    digits_only: {
        "01310-100": "01310100",
        "cep 1.310": "1310",
        "１２３": "",
        "": "",
        None: None,
    },
    clean_header: {
        "Código do Cliente": "Código_do_Cliente",
        "Descrição": "Descricao",
        "AÇÃO ": "AÇÃO_",
    },
    fold_name: {" ÉBANO ": "ébano", "Ebano": "ebano", "\tA": "\ta", None: None},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions_return_documented_values(spark, function, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = session.createDataFrame([(text,) for text in CASES[function]], "text string")
    inputs, outputs = df.select("text", function(F.col("text"))).toArrow().columns
    assert dict(zip(inputs.to_pylist(), outputs.to_pylist())) == CASES[function]


def test_shares_and_allocations_are_rounded_from_exact_values(spark):
    rng = random.Random(3)
    bounds = [10**digits for digits in range(1, 24)] * 9
    cents = [(rng.randint(-bound, bound), rng.randint(1, bound)) for bound in bounds]
    goals = [Decimal(goal) for goal in ("5000", "0.5", "123456789012345.675")]
    rounding_boundary_cases = [
        (sign * (10**20 + offset), 2 * 10**26)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    rows = [
        (
            Decimal(numerator).scaleb(-2),
            Decimal(denominator).scaleb(-2),
            rng.choice(goals),
        )
        for numerator, denominator in cents + rounding_boundary_cases + [(1, -8)]
    ] + [(Decimal("9999999999999999.99"), Decimal("0.01"), Decimal(7))]
    df = spark.createDataFrame(
        rows, f"top decimal(28,2), bottom decimal(38,2), goal {EXACT_DECIMAL_TYPE}"
    )
    shares = df.withColumn("share", rounded_ratio(F.col("top"), F.col("bottom"), 6))
    allocations = shares.withColumn("part", apply_share(F.col("share"), F.col("goal")))
    for numerator, denominator, goal, share, allocation in allocations.collect():
        assert share == round_half_up(Fraction(numerator) / Fraction(denominator), 6)
        assert allocation == round_half_up(Fraction(share) * Fraction(goal), 2)
