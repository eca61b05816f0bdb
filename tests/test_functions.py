from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit

from fareledger.functions.cards import mask_card_number
from fareledger.functions.money import (
    sum_amounts,
    money,
    divide_money,
    round_money,
    multiply_money,
    truncate_money,
)
from fareledger.functions.text import normalize_code, is_blank, split_trimmed, zero_pad

amounts = st.decimals(min_value=-(10**5), max_value=10**5, places=4)


def evaluate_expressions(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def round_half_away_from_zero(value, decimals):
    units = int(abs(value) * 10**decimals + Fraction(1, 2))
    return Decimal(units if value >= 0 else -units).scaleb(-decimals)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(amounts, amounts, amounts.filter(bool)), min_size=20, max_size=40
    )
)
def test_products_and_quotients_are_rounded_once(spark, rows):
    df = spark.createDataFrame(
        rows, "a decimal(19,4), b decimal(19,4), c decimal(19,4)"
    )
    result_df = df.select(
        "*",
        round_money(multiply_money("a", "b"), 2),
        divide_money(multiply_money("a", "b"), "c", 4),
    )
    for a, b, c, product, quotient in result_df.collect():
        assert product == round_half_away_from_zero(Fraction(a) * Fraction(b), 2)
        assert quotient == round_half_away_from_zero(
            Fraction(a) * Fraction(b) / Fraction(c), 4
        )


def test_values_just_under_a_half_round_down(spark):
    product = round_money(
        multiply_money(money(Decimal("0.0031")), money(Decimal("1.6129"))), 2
    )
    quotient = divide_money(
        multiply_money(money(1), money(1)), money(Decimal("20000.0001")), 4
    )
    assert evaluate_expressions(spark, product, quotient) == [0, 0]


def test_large_quotients_do_not_overflow(spark):
    large_amount = money(900_000_000_000_000)
    assert evaluate_expressions(
        spark, divide_money(multiply_money(large_amount, money(1)), money(1), 4)
    ) == [900_000_000_000_000]


def test_truncate_money_rounds_towards_zero(spark):
    truncated = [
        truncate_money(lit(Decimal(value)), 2) for value in ("2.5075", "-2.5075")
    ]
    assert evaluate_expressions(spark, *truncated) == [Decimal("2.5"), Decimal("-2.5")]


def test_sum_amounts_treats_nulls_as_zero(spark):
    amount_array = array(money(1), money(None), money(Decimal("2.5")))
    null_array = lit(None).cast("array<decimal(19,4)>")
    assert evaluate_expressions(
        spark, sum_amounts(amount_array), sum_amounts(null_array)
    ) == [Decimal("3.5"), 0]


def test_is_blank_matches_only_null_empty_or_ascii_spaces(spark):
    texts = [None, "", "  ", "\t", " "]
    blank_flags = evaluate_expressions(
        spark, *[is_blank(lit(text).cast("string")) for text in texts]
    )
    assert blank_flags == [True, True, True, False, False]


def test_normalize_code_preserves_accents(spark):
    assert evaluate_expressions(spark, normalize_code(lit(" añón "))) == ["AÑÓN"]


def test_split_trimmed_strips_spaces_and_drops_empty_entries(spark):
    assert evaluate_expressions(spark, split_trimmed(lit(" a b ,, ,c,\td"), ",")) == [
        ["a b", "c", "\td"]
    ]


def test_zero_pad_pads_without_truncating(spark):
    padded = evaluate_expressions(spark, zero_pad(lit(42)), zero_pad(lit(123456789)))
    assert padded == ["00000042", "123456789"]


def test_long_card_numbers_are_masked_to_last_four_digits(spark):
    assert evaluate_expressions(
        spark, mask_card_number(lit("12345")), mask_card_number(lit("123456"))
    ) == ["12345", "3456"]
