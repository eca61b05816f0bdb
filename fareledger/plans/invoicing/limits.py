"""Jobs that check drafts against credit limits and contract budgets in chronological order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from fareledger.functions.columns import alias_columns
from fareledger.functions.money import WIDE_MONEY_TYPE, money, or_zero
from fareledger.functions.text import is_blank
from fareledger.operators.accounts import contract_budgets, credit_room
from fareledger.operators.drafts import DRAFT_ORDER, draft_total, line_sum
from fareledger.operators.limits import with_budget, without_contracts
from fareledger.operators.scale.drawdown import with_verdicts
from fareledger.operators.scale.pools import ACCEPTED, OVER_BUDGET
from fareledger.sources.scratch import checkpoint_rows
from fareledger.sources.store import Store
from fareledger.sources.tables import Tables


def check_credit_limit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enforce credit limits for clients with credit checks enabled and write closing ``balances``."""
    tables = Tables(spark, data_dir)
    drafts = tables.invoice_requests.select(
        *DRAFT_ORDER,
        *alias_columns(account="client", credit=line_sum("credit"), total=money(0)),
    )
    credit_lines = _credit_lines(tables.client_accounts.where("profile.credit_check"))
    drawdowns = without_contracts(drafts.join(credit_lines, "account"))
    evaluated = _evaluate_limits(drawdowns, "account")
    Store(spark, out_dir).commit(balances=_closing_balances(evaluated))
    return evaluated.select(
        "request_id",
        col("account").alias("client"),
        "credit",
        *alias_columns(
            accepted=col("verdict") == ACCEPTED, balance_after=_balance_after()
        ),
    )


def check_contract_budget(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enforce budgets on drafts that reference a contract and write the closing ``budgets``."""
    tables = Tables(spark, data_dir)
    drafts = tables.invoice_requests.where(~is_blank("contract")).select(
        *DRAFT_ORDER,
        "contract",
        *alias_columns(
            account="client",
            total=draft_total(),
            credit=money(0),
            credit_room=money(None),
        ),
    )
    drawdowns = with_budget(drafts, contract_budgets(tables.client_accounts))
    evaluated = _evaluate_limits(drawdowns, "account", "contract")
    Store(spark, out_dir).commit(budgets=_closing_budgets(evaluated))
    status = when(col("verdict") == OVER_BUDGET, "rejected").otherwise(col("verdict"))
    return evaluated.select(
        "request_id",
        col("account").alias("client"),
        "contract",
        "total",
        *alias_columns(status=status, remaining_after=_remaining_after()),
    )


def credit_and_budget_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enforce credit limits and budgets together, so a draft rejected by either consumes neither.

    Writes the closing ``balances`` and ``budgets``.
    """
    tables = Tables(spark, data_dir)
    accounts = tables.client_accounts
    drafts = tables.invoice_requests.select(
        *DRAFT_ORDER,
        "contract",
        *alias_columns(
            account="client", credit=line_sum("credit"), total=draft_total()
        ),
    )
    drawdowns = with_budget(
        drafts.join(_credit_lines(accounts), "account"), contract_budgets(accounts)
    )
    evaluated = _evaluate_limits(drawdowns, "account")
    Store(spark, out_dir).commit(
        balances=_closing_balances(evaluated), budgets=_closing_budgets(evaluated)
    )
    return evaluated.select(
        "request_id",
        col("account").alias("client"),
        "credit",
        "total",
        *alias_columns(status="verdict", balance_after=_balance_after()),
    )


def _evaluate_limits(drawdowns: DataFrame, *keys: str) -> DataFrame:
    return checkpoint_rows(with_verdicts(checkpoint_rows(drawdowns), keys, DRAFT_ORDER))


def _credit_lines(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        *alias_columns(
            account="client",
            opening=or_zero("profile.balance"),
            credit_room=credit_room(),
        )
    )


def _balance_after() -> Column:
    return (col("opening") + col("credit_used")).cast(WIDE_MONEY_TYPE)


def _remaining_after() -> Column:
    return (col("budget") - col("budget_used")).cast(WIDE_MONEY_TYPE)


def _closing_balances(evaluated: DataFrame) -> DataFrame:
    closing_balance = max_by(_balance_after(), struct(*DRAFT_ORDER))
    return evaluated.groupBy("account").agg(closing_balance.alias("balance"))


def _closing_budgets(evaluated: DataFrame) -> DataFrame:
    closing_budget = max_by(_remaining_after(), struct(*DRAFT_ORDER))
    by_contract = evaluated.where("budget is not null").groupBy("account", "contract")
    return by_contract.agg(closing_budget.alias("remaining"))
