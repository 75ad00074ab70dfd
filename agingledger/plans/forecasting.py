"""Forward-looking views on open receivables: late-payment risk and expected collections.

Both learn from the current invoices' own payment history at ``as_of`` and
run as Spark jobs: features are column expressions over each invoice's
payment runs, the risk model is Spark MLlib's logistic regression, and the
forecast applies weekly collection rates to the open balances.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agingledger.functions import money
from agingledger.functions.dates import date_lit, days_past
from agingledger.operators.balances import paid_on
from agingledger.plans.marts import invoice_segments
from agingledger.session import materialise
from agingledger.types import MONEY

# An invoice is late when it is not fully paid this many days after its due date.
LATE_AFTER_DAYS = 30

# Days after the due date on which decided invoices are looked at to learn from them.
MOMENTS = (-21, -7, 7, 21)

FEATURES = ["log_total", "terms_days", "days_to_outcome", "paid_share", "customer_late_rate", "customer_outcomes"]


def invoice_outcomes(stg: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Invoices with their payment runs, ``check_day`` and ``late``.

    ``late`` is 1 or 0 once the check day has come, NULL before it or without
    a due date.
    """
    first_day = F.date_add("invoice_issue_date", 1)
    check_day = F.greatest(F.date_add("invoice_due_date", LATE_AFTER_DAYS), first_day)
    inv = invoice_segments(stg, as_of).withColumn(
        "check_day", F.when(F.col("invoice_due_date").isNotNull(), check_day)
    )
    owed = money.sub(F.col("total"), paid_on(F.col("segments"), F.col("check_day")))
    return inv.withColumn("late", F.when(F.col("check_day") <= date_lit(as_of), (owed > 0).cast("double")))


def late_history(outcomes: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Per customer id and month: outcomes known before that month, and how many were late.

    Outcomes are counted per month first, so the running sum sees one row per
    customer and month at most.
    """
    known_from = F.add_months(F.trunc("check_day", "month"), 1)
    monthly = (
        outcomes.where(F.col("late").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", known_from.alias("month"))
        .agg(F.count(F.lit(1)).alias("known"), F.sum("late").alias("known_late"))
    )
    w = Window.partitionBy("customer_id").orderBy("month")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.greatest(F.col("month"), F.trunc(date_lit(as_of), "month"))
    runs = monthly.select(
        "customer_id",
        "month",
        F.coalesce(F.add_months(F.lead("month").over(w), -1), last).alias("until"),
        F.sum("known").over(upto).alias("known"),
        F.sum("known_late").over(upto).alias("known_late"),
    )
    months = F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))
    return runs.select("customer_id", F.explode_outer(months).alias("month"), "known", "known_late")


def open_at(outcomes: DataFrame, history: DataFrame) -> DataFrame:
    """Invoices that owed money on their ``seen_on`` day, with what was known on that day."""
    total = F.col("total")
    paid = paid_on(F.col("segments"), F.col("seen_on"))
    rows = outcomes.select(
        "invoice_id",
        "customer_id",
        "customer_name",
        "invoice_due_date",
        "late",
        F.trunc("seen_on", "month").alias("month"),
        money.sub(total, paid).alias("outstanding"),
        F.log1p(F.greatest(total, money.zero()).cast("double")).alias("log_total"),
        days_past(F.col("invoice_due_date"), F.col("invoice_issue_date")).cast("double").alias("terms_days"),
        F.least(days_past(F.col("check_day"), F.col("seen_on")), F.lit(LATE_AFTER_DAYS - MOMENTS[0]))
        .cast("double")
        .alias("days_to_outcome"),
        F.when(total > 0, paid.cast("double") / total.cast("double")).otherwise(F.lit(0.0)).alias("paid_share"),
    ).where(F.col("outstanding") > 0)
    known, late = (F.coalesce(F.col(c), F.lit(0)) for c in ("known", "known_late"))
    return (
        rows.join(history, ["customer_id", "month"], "left")
        .withColumn("customer_late_rate", (late + 1.0) / (known + 2.0))
        .withColumn("customer_outcomes", F.log1p(known.cast("double")))
    )


def risk_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="late", maxIter=50, regParam=0.01),
        ]
    )


def late_payment_risk(stg: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every open invoice at ``as_of`` with the chance that it is still unpaid 30 days past due.

    Invoices whose 30 days have passed are late already: ``late_risk`` 1 and
    band ``late``.  Without a due date nothing can be late: NULL and band
    ``no due date``.  The others are scored by a model that learns from decided
    invoices, each as it stood on several days around its due date, using only
    what was known on those days.  While no invoice is decided, the score is NULL
    and the band ``unknown``.
    """
    cutoff = date_lit(as_of)
    outcomes = invoice_outcomes(stg, as_of)
    history = late_history(outcomes, as_of)
    moments = F.array(*[F.date_add("invoice_due_date", m) for m in MOMENTS])
    seen = outcomes.where(F.col("late").isNotNull()).withColumn("seen_on", F.explode_outer(moments))
    seen = seen.where((F.col("seen_on") > F.col("invoice_issue_date")) & (F.col("seen_on") < F.col("check_day")))
    # the optimiser passes over the training rows many times: keep them
    # materialised (recomputed from lineage if an executor is lost)
    train = open_at(seen, history).select("late", *FEATURES).persist(StorageLevel.MEMORY_AND_DISK)

    open_now = open_at(outcomes.withColumn("seen_on", cutoff), history)
    undecided = F.col("late").isNull() & F.col("invoice_due_date").isNotNull()
    if train.isEmpty():
        scored = open_now.where(undecided).withColumn("late_risk", F.lit(None).cast("double"))
    else:
        model = risk_pipeline().fit(train)
        scored = model.transform(open_now.where(undecided)).withColumn("late_risk", vector_to_array("probability")[1])
    train.unpersist()
    band = (
        F.when(F.col("late_risk") >= 0.66, F.lit("high"))
        .when(F.col("late_risk") >= 0.33, F.lit("medium"))
        .when(F.col("late_risk").isNotNull(), F.lit("low"))
        .otherwise(F.lit("unknown"))
    )
    no_due_date = F.col("invoice_due_date").isNull()
    settled = open_now.where(~undecided).withColumn("late_risk", F.when(~no_due_date, F.lit(1.0)))

    def report(rows: DataFrame, risk_band: Column) -> DataFrame:
        return rows.select(
            "invoice_id",
            "customer_name",
            "invoice_due_date",
            "outstanding",
            days_past(cutoff, F.col("invoice_due_date")).alias("days_past_due"),
            "late_risk",
            risk_band.alias("risk_band"),
        )

    return report(scored, band).unionByName(
        report(settled, F.when(no_due_date, F.lit("no due date")).otherwise(F.lit("late")))
    )


def _age_band(age_week: Column) -> Column:
    """Weeks since issue: single weeks up to 12, then bands that widen with age."""
    return F.when(age_week < 13, age_week).otherwise(13 + F.floor(2 * F.log2(age_week / 13))).cast("int")


def weekly_collections(stg: DataFrame, as_of: dt.date | str | None, learn_weeks: int) -> DataFrame:
    """What was owed at the start of each past week and collected in it, per name and age band.

    Every invoice that owed money counts, paid later or not.
    """
    inv = invoice_segments(stg, as_of).select("customer_name", "invoice_issue_date", "total", "segments")
    weeks = F.sequence(F.lit(1), F.lit(learn_weeks))
    rows = inv.withColumn("weeks_ago", F.explode_outer(weeks)).withColumn(
        "start", F.date_sub(date_lit(as_of), F.col("weeks_ago") * 7)
    ).where(F.col("start") > F.col("invoice_issue_date"))
    before = paid_on(F.col("segments"), F.col("start"))
    after = paid_on(F.col("segments"), F.date_add("start", 7))
    owed = money.sub(F.col("total"), before).cast("double")
    age = F.floor(days_past(F.col("start"), F.col("invoice_issue_date")) / 7)
    return (
        rows.select(
            "customer_name",
            _age_band(age).alias("band"),
            owed.alias("owed"),
            F.least(F.greatest(money.sub(after, before).cast("double"), F.lit(0.0)), owed).alias("cash"),
        )
        .where(F.col("owed") > 0)
        .groupBy("customer_name", "band")
        .agg(F.sum("owed").alias("owed"), F.sum("cash").alias("cash"), F.count(F.lit(1)).alias("balances"))
    )


def collections_forecast(
    stg: DataFrame,
    as_of: dt.date | str | None = None,
    weeks: int = 8,
    learn_weeks: int = 26,
    prior_balances: float = 20.0,
) -> DataFrame:
    """Expected cash from each customer name's open balances in each of the ``weeks`` after ``as_of``.

    The past ``learn_weeks`` weeks show which share of the money owed at each age
    is collected within a week, company-wide.  A name's own pace, collected
    against expected, scales these rates; it counts as if the name had
    ``prior_balances`` more balances of average size paid at the company's pace, so
    a name without history gets the company's rates.  Each week takes its share
    of what the weeks before have left, so a forecast never exceeds the open
    balance.  The NULL name is a name like any other.
    """
    cutoff = date_lit(as_of)
    past = materialise(weekly_collections(stg, as_of, learn_weeks), "weekly-collections")
    rate = F.coalesce(F.try_divide(F.sum("cash"), F.sum("owed")), F.lit(0.0))
    prior_cash = F.lit(prior_balances) * F.try_divide(F.sum("cash"), F.sum("balances"))
    any_rate, prior = (F.lit(x or 0.0) for x in past.agg(rate, prior_cash).first())
    # one rate per age band: their number grows with the logarithm of the calendar
    rates = past.groupBy("band").agg(rate).orderBy("band").collect()
    known = F.create_map(*[F.lit(x) for row in rates for x in row]) if rates else None

    def company_rate(band: Column) -> Column:
        return any_rate if known is None else F.coalesce(F.try_element_at(known, band), any_rate)

    pace = past.groupBy("customer_name").agg(
        F.try_divide(
            F.sum("cash") + prior, F.sum(F.col("owed") * company_rate(F.col("band"))) + prior
        ).alias("pace")
    ).withColumnRenamed("customer_name", "_name")

    inv = invoice_segments(stg, as_of)
    last = F.get(F.col("segments"), F.size("segments") - 1)
    balances = (
        inv.select(
            "customer_name",
            money.sub(F.col("total"), last["paid"]).cast("double").alias("open"),
            F.floor(days_past(cutoff, F.col("invoice_issue_date")) / 7).alias("age_week"),
        )
        .where(F.col("open") > 0)
        .groupBy("customer_name", "age_week")
        .agg(F.sum("open").alias("open"))
    )
    paced = balances.join(pace, F.col("customer_name").eqNullSafe(F.col("_name")), "left").withColumn(
        "pace", F.coalesce("pace", F.lit(1.0))
    )
    left = F.lit(1.0)
    shares = []
    for week in range(weeks):
        share = F.least(company_rate(_age_band(F.col("age_week") + week)) * F.col("pace"), F.lit(1.0))
        paced = paced.withColumn(f"_share{week}", left * share).withColumn(f"_left{week}", left * (1 - share))
        left = F.col(f"_left{week}")
        shares.append(F.sum(F.col("open") * F.col(f"_share{week}")))
    out = paced.groupBy("customer_name").agg(F.array(*shares).alias("cash")).select(
        "customer_name", F.posexplode_outer("cash").alias("week", "cash")
    )
    return out.select(
        "customer_name",
        (F.col("week") + 1).alias("week"),
        F.date_add(cutoff, F.col("week") * 7 + 1).alias("week_start"),
        F.date_add(cutoff, F.col("week") * 7 + 7).alias("week_end"),
        # rounded down to cents, so that the weeks never add up to more than is owed
        (F.floor(F.col("cash") * 100) / 100).cast(MONEY).alias("expected_cash"),
    )
