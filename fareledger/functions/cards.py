"""Column expressions for payment methods and card numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, right, when

from fareledger.functions.columns import ColumnOrName, col
from fareledger.functions.money import money
from fareledger.functions.text import is_blank, default_if_blank

CASH = "EFE"
CARD = "TC"


def mask_card_number(card_number: ColumnOrName) -> Column:
    """Mask a card number for storage: keep the last four characters if it has more than five."""
    number = col(card_number)
    return when(length(number) > 5, right(number, lit(4))).otherwise(number)


def mask_card(card: ColumnOrName) -> Column:
    """Mask the ``card_number`` field of a card struct."""
    return col(card).withField("card_number", mask_card_number(col(card).card_number))


def ticket_payment_method() -> Column:
    """Return the ticket's payment method, defaulting to card if it has a card type, else cash."""
    return default_if_blank(
        "method", when(is_blank("card1.card_type"), CASH).otherwise(CARD)
    )


def cash_portion(amount: ColumnOrName, on_credit: ColumnOrName) -> Column:
    """Return 0 if the amount is paid on credit, otherwise the full amount."""
    return when(col(on_credit), money(0)).otherwise(col(amount))


def credit_portion(amount: ColumnOrName, on_credit: ColumnOrName) -> Column:
    """Return the full amount if it is paid on credit, otherwise 0."""
    return when(col(on_credit), col(amount)).otherwise(money(0))
