"""Chain activity seen with exchange prices: the value of transactions and how activity and price moves go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.timeseries import SECONDS_PER_DAY, drop_incomplete
from quarry.session import reliable_checkpoint


def hourly_value(tx: DataFrame, candles: DataFrame, delay: int = 60) -> DataFrame:
    """``(exchange, hour_start, tx_count, priced, value)``: each hour's transactions at the price known at their time.

    A candle's close is known ``delay`` seconds after its ``timestamp`` and holds until the exchange's next
    usable one, however much later; null and NaN closes are not usable.  Transactions before the first
    have no price and are only counted in ``tx_count``.  ``value`` is null if no transaction has one.
    """
    usable = drop_incomplete(candles, ["close"]).dropDuplicates(["exchange", "timestamp"])
    closes = usable.select(
        "exchange", F.ceil(F.col("timestamp") + delay).alias("at"), "timestamp", "close",
        F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("btc"),
    )
    # all transactions of one second have one price, so sums per second are enough
    moved = tx.groupBy(F.col("block_timestamp").cast("long").alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount_btc").alias("btc")
    )
    # one short name for each market
    exchanges = usable.agg(F.collect_set("exchange")).scalar()
    wanted = moved.select(
        F.explode(exchanges).alias("exchange"), "at", F.lit(None).cast("double").alias("timestamp"),
        F.lit(None).cast("double").alias("close"), "n", "btc",
    )
    day = F.floor(F.col("at") / SECONDS_PER_DAY)
    events = reliable_checkpoint(closes.unionByName(wanted).withColumn("day", day))

    # the last close of each day is carried over to the days after it, so that days can be read in parallel
    days = events.groupBy("exchange", "day").agg(F.max_by("close", "timestamp").alias("last"))
    earlier = Window.partitionBy("exchange").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("exchange", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    inside = Window.partitionBy("exchange", "day").orderBy("at", F.col("timestamp").asc_nulls_last())
    today = F.last("close", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    priced = events.withColumn("today", today).where("n > 0").join(carried, ["exchange", "day"])
    price = F.coalesce("today", "carried")
    return priced.groupBy("exchange", F.timestamp_seconds(F.floor(F.col("at") / 3600) * 3600).alias("hour_start")).agg(
        F.sum("n").alias("tx_count"),
        F.coalesce(F.sum(F.when(price.isNotNull(), F.col("n"))), F.lit(0)).alias("priced"),
        F.sum(F.col("btc") * price).alias("value"),
    )


def activity_price_lag(features: DataFrame, reach: int = 60) -> DataFrame:
    """``(exchange, lag_minutes, pairs, count_correlation, volume_correlation)`` for lags from ``-reach`` to ``reach``.

    Correlates the price change of each minute with the chain activity ``lag_minutes`` before it.
    ``features`` are minute feature rows.  A change needs usable closes exactly one minute apart, and
    gaps are never bridged.  A correlation is null with fewer than two pairs or if one side never varies.
    """
    minutes = reliable_checkpoint(
        features.dropDuplicates(["exchange", "unix_timestamp"]).select(
            "exchange", F.col("unix_timestamp").alias("at"), "price_close", "tx_count", "tx_volume_btc"
        )
    )
    closes = drop_incomplete(minutes.select("exchange", "at", "price_close"), ["price_close"])
    before = closes.where("price_close != 0").select("exchange", (F.col("at") + 60).alias("at"), F.col("price_close").alias("earlier"))
    changes = closes.join(before, ["exchange", "at"]).select(
        "exchange", "at", (F.col("price_close") / F.col("earlier") - 1).alias("change")
    )
    lags = F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("lag_minutes")
    shifted = changes.select("exchange", "at", "change", lags).withColumn("at", F.col("at") - F.col("lag_minutes") * 60)
    varies = lambda c: F.min(c) < F.max(c)
    # the built-in correlation fails on sides that never vary
    spread = lambda c: F.stddev_pop("change") * F.stddev_pop(c)
    correlation = lambda c: F.when(varies("change") & varies(c), F.try_divide(F.covar_pop("change", c), spread(c)))
    found = shifted.join(minutes.drop("price_close"), ["exchange", "at"]).groupBy("exchange", "lag_minutes").agg(
        F.count(F.lit(1)).alias("pairs"),
        correlation("tx_count").alias("count_correlation"),
        correlation("tx_volume_btc").alias("volume_correlation"),
    )
    every = minutes.select("exchange").distinct().select("exchange", lags)
    return every.join(found, ["exchange", "lag_minutes"], "left").fillna(0, ["pairs"])
