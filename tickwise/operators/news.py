"""News operators: trading session of an item, relevance to its company,
lexicon sentiment and daily sentiment summaries."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.stats import quantiles, unpivot
from tickwise.sources.news import normalize_stock

# A small finance word lexicon (word, score in [-1, 1]) used when the caller supplies none.
DEFAULT_LEXICON = (
    ("beat", 0.6), ("gain", 0.5), ("gains", 0.5), ("growth", 0.5), ("rally", 0.6), ("surge", 0.6),
    ("upgrade", 0.6), ("record", 0.4), ("expansion", 0.4), ("strong", 0.5), ("profit", 0.4), ("high", 0.2),
    ("launch", 0.3), ("dividend", 0.2), ("deal", 0.2), ("fine", 0.1),
    ("miss", -0.6), ("loss", -0.6), ("losses", -0.6), ("slump", -0.6), ("plunge", -0.7), ("downgrade", -0.6),
    ("lawsuit", -0.6), ("weak", -0.5), ("cut", -0.4), ("low", -0.2), ("regulator", -0.2), ("cost", -0.2),
)

BROADCAST_WORDS = 200_000
"""Lexicons of up to this many words (about 20 MB) are broadcast; larger ones are joined by a shuffle."""


def check_day(ts: str | Column, cutoff_hour: int = 20) -> Column:
    """The session an item counts toward: its weekday if before ``cutoff_hour``, else the next weekday.

    Saturday and Sunday move to Monday; holidays are ignored.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    d = F.to_date(t)
    dow = F.dayofweek(t)
    late = F.hour(t) >= cutoff_hour
    return (F.when(dow == 7, F.date_add(d, 2)).when(dow == 1, F.date_add(d, 1))
            .when(late & (dow == 6), F.date_add(d, 3)).when(late, F.date_add(d, 1)).otherwise(d))


def news_relevance(news: DataFrame, instruments: DataFrame) -> DataFrame:
    """Items whose summary names their company (whole name or its first word), plus items of
    stocks without a known name, which pass with ``matched_name`` false."""
    names = instruments.select(normalize_stock("ticker").alias("_t"),
                               F.lower(F.regexp_replace("name", r"^\s+|\s+$", "")).alias("_name"))
    j = news.join(names, news["stock"] == names["_t"], "left")
    text = F.lower(F.coalesce(F.col("summary"), F.lit("")))
    first = F.split(F.col("_name"), r"\s+").getItem(0)
    matched = F.col("_name").isNotNull() & (F.contains(text, F.col("_name")) | F.contains(text, first))
    return (j.withColumn("matched_name", F.coalesce(matched, F.lit(False)))
            .filter(F.col("_t").isNull() | F.col("matched_name"))
            .groupBy("article_id", "stock").agg(F.max("matched_name").alias("matched_name")))


def lexicon_frame(spark: SparkSession, lexicon=DEFAULT_LEXICON) -> DataFrame:
    """A (word, score) table from pairs; words are lower case."""
    return spark.createDataFrame([(w.lower(), float(s)) for w, s in lexicon], "word string, score double")


def news_sentiment(news: DataFrame, lexicon: DataFrame, alpha: float = 15.0) -> DataFrame:
    """Title and summary scores: the summed word scores s of the whole text, squashed to
    ``s / sqrt(s * s + alpha)``.  Texts without lexicon words score 0.

    The texts' words are never broadcast: they are far more than the size of ``news`` lets Spark expect.
    """
    lexicon = lexicon.hint("broadcast" if lexicon.count() <= BROADCAST_WORDS else "merge")
    parts = []
    for field in ("title", "summary"):
        toks = news.select("article_id", F.explode(F.split(F.lower(F.coalesce(F.col(field), F.lit(""))),
                                                           r"[^\p{L}']+")).alias("word"))
        s = toks.join(lexicon, "word").groupBy("article_id").agg(F.sum("score").alias(f"_{field}"))
        parts.append(s)
    out = news.select("article_id", "stock", "published_at")
    for p in parts:
        out = out.join(p, "article_id", "left")
    squash = lambda c: F.coalesce(c, F.lit(0.0)) / F.sqrt(F.coalesce(c, F.lit(0.0)) ** 2 + F.lit(alpha))
    return out.select("article_id", "stock", "published_at",
                      F.coalesce(F.col("_title"), F.lit(0.0)).alias("title_sum"),
                      squash(F.col("_title")).alias("sentiment_title"),
                      F.coalesce(F.col("_summary"), F.lit(0.0)).alias("summary_sum"),
                      squash(F.col("_summary")).alias("sentiment_summary"))


@F.pandas_udf(T.StringType())
def _unescaped(texts: pd.Series) -> pd.Series:
    return texts.map(html.unescape, na_action="ignore")


def learn_lexicon(items: DataFrame, move: str = "move") -> DataFrame:
    """``word, n_items, mean_move, up_share, score``: how prices moved after the items that hold a word.

    Words are runs of letters in title and summary, in lower case and after HTML entities are resolved; each
    counts once per item.  ``score`` is the word's share of rises less that of all items, so the table serves
    ``news_sentiment`` as a lexicon.  Items without a move are left out.
    """
    items = items.filter(F.col(move).isNotNull())
    up = (F.col(move) > 0).cast("double")
    usual = items.agg(F.avg(up)).first()[0]
    words = F.array_distinct(F.transform(F.regexp_extract_all(_unescaped(F.concat_ws(" ", "title", "summary")), F.lit(r"(\p{L}+)")), F.lower))
    return (items.select(move, F.explode(words).alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_items"), F.avg(move).alias("mean_move"), F.avg(up).alias("up_share"))
            .withColumn("score", F.col("up_share") - F.lit(usual).cast("double")))


def daily_summary(news: DataFrame) -> DataFrame:
    """Per (stock, session day): item count and mean and median of both sentiments, NULL scores skipped.

    Medians are exact and come from ``quantiles``, so one busy stock-day is
    spread over many tasks rather than held in one.
    """
    rows = news.filter(F.col("check_day").isNotNull())
    keys = ["stock", "check_day"]
    means = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.avg("sentiment_summary").alias("sentiment_summary_avg"),
        F.avg("sentiment_title").alias("sentiment_title_avg"))
    long = unpivot(rows.select(*keys, "sentiment_summary", "sentiment_title"),
                   ["sentiment_summary", "sentiment_title"], keep=keys, name="score")
    med = quantiles(long, [*keys, "score"], "value", (0.5,)).groupBy(*keys).agg(
        F.max(F.when(F.col("score") == "sentiment_summary", F.col("_q")[0])).alias("sentiment_summary_med"),
        F.max(F.when(F.col("score") == "sentiment_title", F.col("_q")[0])).alias("sentiment_title_med"))
    return means.join(med, keys, "left").withColumn(
        "id", F.concat_ws("_", "stock", F.date_format("check_day", "yyyy-MM-dd"))).select(
        "id", "stock", "check_day", "n_items", "sentiment_summary_avg", "sentiment_summary_med",
        "sentiment_title_avg", "sentiment_title_med")
