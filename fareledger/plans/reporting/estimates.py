"""Models trained on historical bookings and used to score later ones."""

from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    exp,
    explode,
    expr,
    floor,
    greatest,
    hour,
    last_day,
    least,
    lit,
    log,
    min_by,
    regr_avgx,
    regr_slope,
    sequence,
    struct,
    try_divide,
    when,
)

from fareledger.functions.cards import ticket_payment_method
from fareledger.functions.columns import is_true, timestamp_ntz_literal, alias_columns
from fareledger.functions.text import normalize_code, is_blank
from fareledger.operators.codes import with_master_fields
from fareledger.operators.items import prefix_booking_columns, with_booking
from fareledger.operators.learning import category_tokens, fit_on_tokens, word_tokens
from fareledger.operators.trips import TRAVEL_ORDER, with_trip
from fareledger.sources.scratch import checkpoint_rows
from fareledger.sources.tables import Tables

TRAINING_CUTOFF = datetime(2025, 4, 1)
FORECAST_MONTH = date(2025, 6, 1)

# A fare is an outlier if it differs from the expected fare by more than this factor.
OUTLIER_FACTOR = 3

_PRIOR_PRECISION = 10

# Days of history at which the trend gets a weight of 0.5.
_MIN_TREND_DAYS = 84


def void_risk_model(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the void probability of tickets booked on or after ``training_cutoff``.

    Fits a logistic regression on how, when and by whom earlier tickets were sold. Tickets with the
    same features and label become one weighted example, so training iterates over a small table.
    """
    tables = Tables(spark, data_dir)
    tokens = category_tokens(
        system="gds",
        agent="agent",
        branch="branch",
        scope="booking_scope",
        quarter_of_day=floor(hour("booked_at") / 6),
        method=ticket_payment_method(),
        document="ticket_type",
        reissue=~is_blank("reissue_of"),
        penalty=~is_blank("penalty_code"),
    )
    tickets = with_booking(
        tables.tickets, prefix_booking_columns(tables.bookings)
    ).select(
        "ticket_id",
        *alias_columns(
            tokens=tokens,
            label=col("voided").cast("double"),
            earlier=col("booked_at") < timestamp_ntz_literal(training_cutoff),
        ),
    )
    grouped = tickets.where("earlier and label is not null").groupBy("tokens", "label")
    training_df = checkpoint_rows(grouped.agg(count("*").alias("weight")))
    scoring_df = tickets.where("not earlier").select("ticket_id", "tokens")

    ticket_count, void_count = (
        training_df.agg(F.sum("weight"), F.sum(expr("weight * label")))
        .fillna(0)
        .first()
    )
    if void_count in (0, ticket_count):
        return scoring_df.select(
            "ticket_id", lit((void_count + 1) / (ticket_count + 2)).alias("risk")
        )
    # Regularization shrinks the coefficients of rare values and weakens as the training set grows.
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / ticket_count,
        standardization=False,
    )
    predictions = fit_on_tokens(training_df, regression).transform(scoring_df)
    return predictions.select(
        "ticket_id", F.round(vector_to_array("probability")[1], 6).alias("risk")
    )


def fare_estimate_model(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict fares for tickets booked on or after ``training_cutoff`` and flag likely typos.

    Airline, cabin, currency and itinerary have multiplicative effects, so the model is a linear
    regression on the log fare. Tickets with the same features become one weighted example.
    """
    tables = Tables(spark, data_dir)
    dated_bookings = prefix_booking_columns(tables.bookings).where(
        "booked_at is not null"
    )
    first_cabin = min_by("cabin", when(col("cabin").isNotNull(), struct(*TRAVEL_ORDER)))
    bookings = with_trip(dated_bookings, tables.flight_segments, cabin=first_cabin)
    tokens = category_tokens(
        currency="currency",
        scope="booking_scope",
        airline=normalize_code("airline"),
        document="ticket_type",
        cabin="cabin",
        segments="segment_count",
        round_trip="round_trip",
    )
    priced_tickets = tables.tickets.where("fare > 0 and currency is not null")
    tickets = checkpoint_rows(
        with_booking(priced_tickets, bookings).select(
            "ticket_id",
            "fare",
            *alias_columns(
                tokens=tokens,
                earlier=col("booked_at") < timestamp_ntz_literal(training_cutoff),
            ),
        )
    )
    grouped = tickets.where("earlier").groupBy("tokens")
    training_df = checkpoint_rows(
        grouped.agg(*alias_columns(label=avg(log("fare")), weight=count("*")))
    )
    scoring_df = tickets.where("not earlier")

    if training_df.isEmpty():
        predictions = scoring_df.withColumn("prediction", lit(0.0))
    else:
        regression = LinearRegression(weightCol="weight", regParam=1e-3)
        predictions = fit_on_tokens(training_df, regression).transform(scoring_df)
    fare = col("fare").cast("double")
    expected = exp(F.round("prediction", 6))
    is_outlier = (fare > expected * OUTLIER_FACTOR) | (fare < expected / OUTLIER_FACTOR)
    return predictions.select(
        "ticket_id",
        "fare",
        *alias_columns(expected_fare=expected, suspicious=is_outlier),
    )


def service_concept_model(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the concept of services that are unlabelled or not booked before ``training_cutoff``.

    Fits a Naive Bayes classifier on the description words of earlier services with a known concept.
    """
    tables = Tables(spark, data_dir)
    described_services = tables.booked_services.where(~is_blank("description"))
    services = with_booking(described_services, prefix_booking_columns(tables.bookings))
    services = with_master_fields(
        services, "concept", tables.master_data, "CONCEPT", known="code"
    )
    label = when(
        is_true(col("booked_at") < timestamp_ntz_literal(training_cutoff)), col("known")
    )
    services = checkpoint_rows(
        services.select(
            "service_id",
            *alias_columns(tokens=word_tokens("description"), taught=label),
        )
    )
    training_df = services.where("taught is not null")
    scoring_df = services.where("taught is null")

    if training_df.isEmpty():
        null_columns = alias_columns(
            proposed=lit(None).cast("string"), confidence=lit(None).cast("double")
        )
        return scoring_df.select("service_id", *null_columns)
    indexer = StringIndexer(
        inputCol="taught", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(training_df)
    predictions = fit_on_tokens(
        indexer_model.transform(training_df), NaiveBayes()
    ).transform(scoring_df)
    return predictions.select(
        "service_id",
        *alias_columns(
            proposed=lit(indexer_model.labels)[col("prediction").cast("int")],
            confidence=F.round(array_max(vector_to_array("probability")), 6),
        ),
    )


def booking_volume_forecast(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Return each branch's forecast and actual daily bookings from ``month`` to the month's end.

    The forecast is the branch's day-of-week mean over its full history, adjusted by a linear trend
    whose weight grows with the length of that history. The model is fitted on daily counts.
    """
    tables = Tables(spark, data_dir)
    start_date = lit(month)
    end_date = last_day(lit(month))
    day = col("day")
    counts = (
        tables.bookings.select("branch", col("booked_at").cast("date").alias("day"))
        .where(day <= end_date)
        .groupBy("branch", "day")
        .agg(count("*").alias("actual"))
    )
    branches = tables.offices.where("parent is null").select(
        col("office").alias("branch")
    )
    first_booking_dates = counts.groupBy("branch").agg(F.min(day).alias("opened"))
    calendar = branches.join(first_booking_dates, "branch", "left").select(
        "branch", explode(sequence(least("opened", start_date), end_date)).alias("day")
    )
    daily_df = calendar.join(counts, ["branch", "day"], "left").fillna({"actual": 0})

    branch_window = Window.partitionBy("branch")
    weekday_window = Window.partitionBy("branch", dayofweek(day))
    daily_df = daily_df.withColumn("seen", when(day < start_date, col("actual")))
    daily_df = daily_df.withColumn("usual", avg("seen").over(weekday_window))

    observed = col("seen")
    day_offset = datediff(day, start_date)
    slope = regr_slope(observed - col("usual"), day_offset).over(branch_window)
    centered_offset = day_offset - regr_avgx(observed, day_offset).over(branch_window)
    trend_weight = 1 - 1 / (
        1 + (count(observed).over(branch_window) / _MIN_TREND_DAYS) ** 3
    )
    growth = trend_weight * try_divide(
        slope * centered_offset, avg(observed).over(branch_window)
    )
    forecast = greatest(col("usual") * (1 + coalesce(growth, lit(0.0))), lit(0.0))
    return (
        daily_df.withColumn("forecast", F.round(forecast, 6))
        .where(day >= start_date)
        .select("branch", "day", "actual", "forecast")
    )
