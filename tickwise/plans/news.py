"""News jobs: landing, sessions, relevance, sentiment and the daily summary file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.series import is_up_expr, series_window
from tickwise.operators import events
from tickwise.operators import news as nw
from tickwise.operators.point_in_time import known_facts
from tickwise.session import new_table_path
from tickwise.sources import company
from tickwise.sources.bars import bars
from tickwise.sources.company import analyst_ratings_job
from tickwise.sources.news import clean_news_job, read_news_summary, write_news_summary
from tickwise.tables import read_table


def clean_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each news item once, from its latest fetch."""
    return clean_news_job(spark, data_dir)


def news_check_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trading session each item counts toward."""
    n = clean_news_job(spark, data_dir)
    return n.select("article_id", "stock", "published_at", nw.check_day("published_at").alias("check_day"))


def news_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose summary names their company; stocks without a known name pass."""
    return nw.news_relevance(clean_news_job(spark, data_dir), read_table(spark, data_dir, "instruments"))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    n = clean_news_job(spark, data_dir).withColumn("check_day", nw.check_day("published_at"))
    return nw.daily_summary(n)


def news_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median sentiment per stock and session day."""
    return _daily(spark, data_dir)


def news_bar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sentiment summary beside that session's bar, written as a semicolon file with header."""
    b = bars(spark, data_dir).select(F.col("ticker").alias("stock"), F.col("ts").alias("check_day"),
                                     "open", "close", "high", "low", "volume")
    out = (_daily(spark, data_dir).join(b, ["stock", "check_day"], "left")
           .withColumn("news_dt", F.lit(None).cast("timestamp_ntz"))
           .withColumn("change", F.lit("UNCHECKED")))
    path = new_table_path(spark, "news_bar_summary", data_dir)
    write_news_summary(out, path)
    return read_news_summary(spark, path)


def sentiment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the result of holding it on good news and leaving it on bad, beside holding throughout."""
    items = clean_news_job(spark, data_dir).select(
        F.col("stock").alias("ticker"), nw.check_day("published_at").alias("check_day"), "sentiment_title")
    return events.score_backtest(items, bars(spark, data_dir).filter("close > 0"), "check_day", "sentiment_title")


def rating_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns over the five bars after analyst ratings, per firm and action."""
    ratings = analyst_ratings_job(spark, data_dir).select(
        F.col("symbol").alias("ticker"), nw.check_day("rated_at").alias("session"), "firm", "action")
    return events.event_returns(ratings, bars(spark, data_dir).filter("close > 0"), "session", ["firm", "action"])


def news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment of each item's title and summary."""
    return nw.news_sentiment(clean_news_job(spark, data_dir), nw.lexicon_frame(spark))


def news_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the news with the price moves that followed them, as a lexicon for scoring further news."""
    items = clean_news_job(spark, data_dir).select(F.col("stock").alias("ticker"), "title", "summary", nw.check_day("published_at").alias("check_day"))
    move = (F.lead("close").over(series_window()) / F.col("close") - 1) * 100
    priced = bars(spark, data_dir).filter("close > 0").select("ticker", "ts", move.alias("move"))
    return nw.learn_lexicon(events.attach_next_bar(items, priced, "check_day"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar with the news, ratings and company data known by 20:00 of its day, and its next move as label."""
    landed, w = company.read_company_json(spark, data_dir), series_window()
    rows = bars(spark, data_dir).select("ticker", "ts", "close", is_up_expr("close", w).alias("up")).withColumn("label", F.lead("up").over(w))
    items = clean_news_job(spark, data_dir).select(F.col("stock").alias("ticker"), nw.check_day("published_at").alias("check_day"), "sentiment_title")
    moods = (events.attach_next_bar(items, rows.select("ticker", "ts"), "check_day").filter(F.col("ts").isNotNull())
             .groupBy("ticker", "ts").agg(F.avg("sentiment_title").alias("sentiment")))
    rows = rows.join(moods, ["ticker", "ts"], "left").withColumn("cut", F.col("ts").cast("timestamp_ntz") + F.expr("INTERVAL 20 HOURS"))

    ratings = company.analyst_ratings(landed).filter(F.col("rated_at").isNotNull()).select(
        F.col("symbol").alias("ticker"), F.col("rated_at").alias("at"),
        *[(F.coalesce(F.col("action") == a, F.lit(False))).cast("long").alias(name) for a, name in (("up", "upgrades"), ("down", "downgrades"))])
    at = F.col("fetched_at").cast("timestamp_ntz").alias("at")
    measures = ["short_ratio", "forward_pe", "price_to_book"]
    profiles = company.profiles(landed).select(F.col("symbol").alias("ticker"), at, "fetch_id", F.struct(*measures).alias("profile"))
    dates = company.earnings_calendar(landed).groupBy("fetch_id").agg(F.collect_set("earnings_date").alias("dates"))
    calendars = landed.join(dates, "fetch_id").select(F.col("symbol").alias("ticker"), at, "fetch_id", F.struct("dates").alias("calendar"))
    known = known_facts(rows, ratings, profiles.unionByName(calendars, allowMissingColumns=True), ["upgrades", "downgrades"], ["profile", "calendar"])
    ahead = F.array_min(F.filter("calendar.dates", lambda d: d >= F.col("cut")))
    return known.select("ticker", "ts", "close", "sentiment", "upgrades", "downgrades", *[f"profile.{m}" for m in measures],
                        ahead.alias("next_earnings"), "label")
