"""Streaming monitoring views over the billing queue and the invoice drafts.

Each job processes all available input and returns the stored result. When rerun with the same
``out_dir``, it reads only the files that have arrived since the last run.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    struct,
    when,
)

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.columns import timestamp_ntz_literal, alias_columns
from fareledger.functions.money import total
from fareledger.operators.accounts import contract_budgets
from fareledger.operators.drafts import draft_total
from fareledger.operators.items import filter_unbilled
from fareledger.operators.offices import branch_or_head_office
from fareledger.sources.scratch import staged
from fareledger.sources.tables import Tables
from fareledger.streaming.replay import Replay, deduplicate_stream

QUEUE = "billing_queue"
DRAFTS = "invoice_requests"

# Percentage of its budget at which a contract's alert level becomes "near".
BUDGET_WARNING_PERCENT = 80
MAX_DELAY = timedelta(days=7)

# Number of salt buckets for each side of the billing delay join.
DELAY_SALT_BUCKETS = 3


def queue_state_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each booking's queue counts, first and last times and latest entry to ``queue_state``."""
    replay = Replay(spark, data_dir, out_dir)
    queue_df = replay.table(QUEUE)
    latest_entry = F.max(struct("queued_at", "file_name", "branch", "implant"))
    state_df = (
        _union_first_seen(queue_df, deduplicate_stream(queue_df))
        .groupBy("booking_id")
        .agg(
            *alias_columns(
                deliveries=count_if(~col("first_sighting")),
                entries=count_if("first_sighting"),
                first_at=F.min("queued_at"),
                last_at=latest_entry.queued_at,
                branch=latest_entry.branch,
                implant=latest_entry.implant,
                file_name=latest_entry.file_name,
            )
        )
    )
    return replay.upsert(state_df, "queue_state", ["booking_id"])


def queue_arrivals_stream(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert counts per day and branch to ``queue_arrivals``.

    Counts queue rows, distinct bookings, unknown bookings and unbilled tickets.
    """
    tables = Tables(spark, data_dir)
    replay = Replay(spark, data_dir, out_dir)
    unbilled_df = (
        filter_unbilled(tables.tickets)
        .groupBy("booking_id")
        .agg(count("*").alias("tickets"))
    )
    known_bookings_df = tables.bookings.select("booking_id", lit(True).alias("known"))
    lookup_df = staged(known_bookings_df.join(unbilled_df, "booking_id", "full"))

    arrivals_df = replay.table(QUEUE).select(
        "booking_id",
        *alias_columns(
            day=col("queued_at").cast("date"), branch=branch_or_head_office(config)
        ),
    )
    is_first_seen = col("first_sighting")
    daily_counts_df = (
        _union_first_seen(
            arrivals_df,
            deduplicate_stream(arrivals_df).join(lookup_df, "booking_id", "left"),
        )
        .groupBy("day", "branch")
        .agg(
            *alias_columns(
                deliveries=count_if(~is_first_seen),
                booking_count=count_if(is_first_seen),
                unknown_bookings=count_if(is_first_seen & col("known").isNull()),
                pending_tickets=coalesce(F.sum("tickets"), lit(0)),
            )
        )
    )
    return replay.upsert(daily_counts_df, "queue_arrivals", ["day", "branch"])


def billing_delay_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_delay: timedelta = MAX_DELAY,
    salt_buckets: int = DELAY_SALT_BUCKETS,
) -> DataFrame:
    """Join drafts to their booking's recent queue entries and append them to ``billing_delays``.

    An entry matches if it precedes the draft by at most ``max_delay``. Time buckets of that length
    are part of the join key, so a draft is only compared with nearby queue rows. Spark does not
    split skewed keys in stream-stream joins, so each side is also salted into ``salt_buckets`` and
    replicated across the other side's buckets, spreading a hot booking over ``salt_buckets ** 2``
    keys. Both settings must stay the same when the stream is resumed.
    """
    replay = Replay(spark, data_dir, out_dir)

    def to_time_bucket(timestamp_col: str) -> Column:
        since_epoch = col(timestamp_col) - timestamp_ntz_literal(datetime(1970, 1, 1))
        return floor(since_epoch.cast("long") / max_delay.total_seconds())

    def add_salt(
        df: DataFrame, salt_col: str, hash_col: str, other_salt_col: str
    ) -> DataFrame:
        df = df.withColumn(salt_col, pmod(F.hash(hash_col), lit(salt_buckets)))
        return df.withColumn(other_salt_col, explode(lit(list(range(salt_buckets)))))

    queue_df = replay.table(QUEUE).select("booking_id", "queued_at")
    time_buckets = array(to_time_bucket("queued_at"), to_time_bucket("queued_at") + 1)
    queue_df = deduplicate_stream(queue_df).withColumn("period", explode(time_buckets))
    queue_df = add_salt(queue_df, "queue_lane", "queued_at", "draft_lane")
    requests_df = replay.table(DRAFTS).select(
        "request_id", "booking_id", "branch", "requested_at"
    )
    requests_df = add_salt(requests_df, "draft_lane", "request_id", "queue_lane")
    delay = col("requested_at") - col("queued_at")
    delays_df = (
        requests_df.withColumn("period", to_time_bucket("requested_at"))
        .join(queue_df, ["booking_id", "period", "queue_lane", "draft_lane"])
        .where(delay.between(timedelta(0), max_delay))
        .select(
            "request_id",
            "queued_at",
            "booking_id",
            "branch",
            delay.cast("long").alias("delay_seconds"),
        )
    )
    path = f"{replay.store.root}/billing_delays"
    replay.run(
        delays_df.writeStream.format("parquet").option("path", path), "billing_delays"
    )
    return spark.read.schema(delays_df.schema).parquet(path)


def contract_drawdown_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each contract's total drafted amount and budget alert to ``contract_drawdown``."""
    replay = Replay(spark, data_dir, out_dir)
    key_cols = ["client", "contract"]
    budgets_df = contract_budgets(Tables(spark, data_dir).client_accounts)
    aggregates = alias_columns(
        request_count=count("*"),
        demanded=total(draft_total()),
        last_at=F.max("requested_at"),
    )
    requests_df = replay.table(DRAFTS)
    drawdown_df = (
        requests_df.where("client is not null and contract is not null")
        .groupBy(key_cols)
        .agg(*aggregates)
    )

    def add_budget_alert(updates_df: DataFrame) -> DataFrame:
        demanded = col("demanded")
        budget = col("budget")
        alert = (
            when(demanded > budget, "over")
            .when(demanded * 100 >= budget * BUDGET_WARNING_PERCENT, "near")
            .otherwise("ok")
        )
        return updates_df.join(
            budgets_df.withColumnRenamed("account", "client"), key_cols
        ).select(
            *key_cols,
            "budget",
            "request_count",
            "demanded",
            "last_at",
            alert.alias("alert"),
        )

    return replay.upsert(drawdown_df, "contract_drawdown", key_cols, add_budget_alert)


def _union_first_seen(df: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Union all rows with the deduplicated rows, flagging the latter as ``first_sighting``.

    This works around the lack of distinct counts in streaming aggregations.
    """
    return df.withColumn("first_sighting", lit(False)).unionByName(
        deduplicated_df.withColumn("first_sighting", lit(True)),
        allowMissingColumns=True,
    )
