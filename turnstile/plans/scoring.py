"""Learned jobs: each account's chance of renewing, and what a seat should cost at each coming game."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import ratio
from turnstile.operators.facts import distinct_rows, games_dim, reuse
from turnstile.plans.common import fact, tables

SEASON_START = dt.date(2025, 9, 1)


def _categories(*columns: str) -> list:
    """Stages that turn text columns into indicator vectors; values unseen in training share one indicator."""
    codes = [f"{c}_code" for c in columns]
    return [
        StringIndexer(inputCols=list(columns), outputCols=codes, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=codes, outputCols=[f"{c}_is" for c in columns], handleInvalid="keep"),
    ]


def account_seasons(renewals: DataFrame, customers: DataFrame, tickets: DataFrame) -> DataFrame:
    """One row per account and season: whether it renewed, and what was known before 1 January of the season's year.

    Known are its earlier seasons and how many of them it renewed, the plan
    and prior spend of the offer, its longest tenure, and the tickets its
    customers bought in the year before, as far as they had been extracted by
    then.  Tickets are counted per customer and year before any join, so a
    customer with a large part of all tickets is one row there.
    """
    year = F.regexp_extract(F.coalesce("season", F.lit("")), "([0-9]{4})", 1)
    held = distinct_rows(renewals).withColumn("year", year).filter("year <> ''").groupBy("account_id", F.col("year").cast("int").alias("season")).agg(
        F.max(F.coalesce("renewed_flag", F.lit(False))).alias("renewed"),
        F.coalesce(F.min("plan_id").cast("string"), F.lit("none")).alias("plan"),
        F.log1p(F.greatest(F.coalesce(F.sum("prior_spend"), F.lit(0)), F.lit(0)).cast("double")).alias("spend"),
    )
    before = Window.partitionBy("account_id").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumns({
        "seasons_before": F.count(F.lit(1)).over(before).cast("double"),
        "renewed_before": F.count_if("renewed").over(before).cast("double"),
    })
    season = F.year("sale_date") + 1
    known = tickets.filter(F.year("extracted_at") < season).select("ticket_id", "customer_id", season.alias("season")).distinct()
    bought = known.groupBy("customer_id", "season").count()
    people = distinct_rows(customers.select("customer_id", "account_id", "tenure"))
    per_account = people.join(bought, "customer_id").groupBy("account_id", "season").agg(F.sum("count").alias("bought"))
    tenure = people.groupBy("account_id").agg(F.max("tenure").alias("tenure"))
    rows = held.join(per_account, ["account_id", "season"], "left").join(tenure, "account_id", "left")
    return rows.withColumns({
        "bought": F.log1p(F.coalesce("bought", F.lit(0)).cast("double")),
        "tenure": F.coalesce(F.greatest("tenure", F.lit(0)), F.lit(0)).cast("double"),
    })


def renewal_probability(seasons: DataFrame) -> DataFrame:
    """Each account of the latest season with its probability of renewing, learned from all earlier seasons.

    A logistic regression with a penalty: where accounts do not differ in
    what they do, everyone is close to the overall rate.  Without earlier
    seasons the probability is one half.
    """
    seasons = reuse(seasons)
    latest = F.lit(seasons.agg(F.max("season")).first()[0])
    earlier = seasons.filter(F.col("season") < latest).withColumn("label", F.col("renewed").cast("double"))
    now = seasons.filter(F.col("season") == latest)
    if earlier.isEmpty():
        return now.select("account_id", "season", "renewed", F.lit(0.5).alias("renewal_probability"))
    numbers = ["spend", "seasons_before", "renewed_before", "bought", "tenure"]
    model = Pipeline(stages=[
        *_categories("plan"),
        VectorAssembler(inputCols=["plan_is", *numbers], outputCol="features"),
        LogisticRegression(regParam=0.05, maxIter=50),
    ]).fit(earlier)
    chance = vector_to_array("probability")
    # Where every earlier account decided alike, there is only one class or the fit is certain.
    renewing = F.when(F.size(chance) > 1, chance[1]).otherwise(0.5)
    return model.transform(now).select(
        "account_id", "season", "renewed", F.greatest(F.lit(0.001), F.least(F.lit(0.999), renewing)).alias("renewal_probability")
    )


def renewal_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account up for renewal in the latest season; the lowest probabilities are the ones to call first."""
    t = tables(spark, tables_dir)
    return renewal_probability(account_seasons(t.renewals, t.customers, t.tickets))


def _stage() -> Column:
    """Preseason, playoffs or regular season, by the hundreds of the game's number."""
    hundreds = F.floor(F.col("game_id") % 1000 / 100)
    return F.when(hundreds == 9, "preseason").when(hundreds == 4, "playoffs").otherwise("regular")


def price_guide(sales: DataFrame, games: DataFrame, seats: DataFrame, since: dt.date = SEASON_START) -> DataFrame:
    """Expected and actual ticket price per seat zone for each game from ``since`` on.

    The expected price is a product of factors for the zone, the stage of the
    season, weekends and promotions, learned from the tickets of earlier games
    (a Poisson regression with a log link).  Tickets that agree in all of
    these add up to one row with their mean price and number, which gives the
    same fit as the single tickets: what is learned from stays as small as the
    number of combinations.  Combinations whose mean is below zero count as
    zero.  Zones without earlier tickets have no row.
    """
    traits = ["zone", "stage", "day", "promo"]
    schedule = games_dim(games).select(
        "game_id", "game_date", _stage().alias("stage"),
        F.when(F.col("is_weekend"), "weekend").otherwise("weekday").alias("day"),
        F.when(F.col("promo_flag"), "promotion").otherwise("none").alias("promo"),
    )
    zones = distinct_rows(seats.select("seat_id", "zone")).filter("zone is not null")
    sold = reuse(
        sales.join(zones, "seat_id").groupBy("game_id", "zone").agg(F.count(F.lit(1)).alias("tickets"), F.sum("revenue").alias("revenue"))
    )
    earlier = reuse(
        sold.join(schedule.filter(F.col("game_date") < F.lit(since)), "game_id")
        .groupBy(*traits)
        .agg(F.sum("tickets").cast("double").alias("weight"), F.greatest(ratio(F.sum("revenue"), F.sum("tickets")), F.lit(0.0)).alias("label"))
    )
    known = earlier.agg(F.collect_set("zone")).scalar()
    asked = schedule.filter(F.col("game_date") >= F.lit(since)).withColumn("zone", F.explode(known))
    if earlier.isEmpty():
        expected = asked.withColumn("expected_price", F.lit(None).cast("double"))
    else:
        model = Pipeline(stages=[
            *_categories(*traits),
            VectorAssembler(inputCols=[f"{c}_is" for c in traits], outputCol="features"),
            GeneralizedLinearRegression(family="poisson", link="log", weightCol="weight", regParam=1e-6, predictionCol="expected_price"),
        ]).fit(earlier)
        expected = model.transform(asked)
    actual = ratio("revenue", "tickets")
    return expected.join(sold, ["game_id", "zone"], "left").select(
        "game_id", "zone", F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"), actual.alias("actual_price"), "expected_price",
        F.coalesce(actual < 0.9 * F.col("expected_price"), F.lit(False)).alias("underpriced"),
    )


def ticket_price_guide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This season's games and zones with the price that earlier seasons suggest, and which are priced too low."""
    t = tables(spark, tables_dir)
    return price_guide(fact(t, "game_id", "seat_id", "price_paid", "discount"), t.games, t.seats)
