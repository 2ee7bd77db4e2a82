"""Exchange market data: movers, order books, daily metrics, order state and field checks.

Trades come from ``tessera.sources.inputs.priced_trades`` (distinct, symbol and
side upper-cased, a price and a positive quantity) unless a function says
otherwise; order events from ``distinct_orders``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import blank, epoch_window, norm_upper
from tessera.operators.sequence import asof_join


def notional():
    """quantity × price of a trade or order row."""
    return F.col("quantity") * F.col("price")


def top_movers(candles: DataFrame, k: int = 10, window_seconds: int = 900) -> DataFrame:
    """Per 15-minute window, the ``k`` largest gaining and losing one-minute candles."""
    c = candles.select("symbol", F.col("window_start").alias("candle_start"), "change_pct", "notional", "close") \
        .withColumn("window_start", epoch_window("candle_start", window_seconds))
    kind = F.when(F.col("change_pct") > 0, "GAINER").when(F.col("change_pct") < 0, "LOSER")
    c = c.withColumn("kind", kind).where(F.col("kind").isNotNull())
    strength = F.when(F.col("kind") == "GAINER", -F.col("change_pct")).otherwise(F.col("change_pct"))
    w = Window.partitionBy("window_start", "kind").orderBy(strength, "symbol", "candle_start")
    return c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def market_breadth(candles: DataFrame, k: int = 10, window_seconds: int = 900) -> DataFrame:
    """BULLISH, BEARISH or NEUTRAL per 15-minute window from its capped mover counts.

    A window's mover lists hold min(k, candles gaining) and min(k, candles
    losing) rows, so the counts come from one aggregate over the candles.
    """
    w = candles.withColumn("window_start", epoch_window("window_start", window_seconds)).groupBy("window_start") \
        .agg(F.least(F.lit(k), F.count_if(F.col("change_pct") > 0)).cast("int").alias("gainers"),
             F.least(F.lit(k), F.count_if(F.col("change_pct") < 0)).cast("int").alias("losers"))
    sentiment = (F.when(F.col("gainers") > F.col("losers"), "BULLISH")
                 .when(F.col("gainers") < F.col("losers"), "BEARISH").otherwise("NEUTRAL"))
    return w.withColumn("sentiment", sentiment)


def whale_orders(orders: DataFrame, min_quantity=1000, min_notional=100_000) -> DataFrame:
    opened = orders.where(F.col("status") == "OPEN")
    whales = opened.withColumn("notional", notional().cast("double")).where(
        (F.col("quantity") > min_quantity) | F.coalesce(F.col("notional") > min_notional, F.lit(False)))
    impact = F.when(F.col("side") == "BUY", 0.001 * F.col("notional")).when(F.col("side") == "SELL",
                                                                             -0.001 * F.col("notional"))
    kind = (F.when(F.col("notional") > 1_000_000, "MEGA_WHALE").when(F.col("notional") > 500_000, "LARGE_WHALE")
            .otherwise("WHALE"))
    return whales.withColumn("impact", impact).withColumn("whale_type", kind)


def wash_windows(trades: DataFrame, min_trades: int = 50, max_prices: int = 3, min_volume=10_000) -> DataFrame:
    agg = (trades.groupBy("symbol", "buy_order_id", "sell_order_id", F.window("trade_ts", "5 minutes"))
           .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("price").alias("prices"),
                F.sum("quantity").alias("volume")))
    hits = agg.where((F.col("n") > min_trades) & (F.col("prices") < max_prices) & (F.col("volume") > min_volume))
    score = F.lit(100.0) * F.col("n") / F.col("prices")
    level = F.when(score > 500, "HIGH").when(score > 200, "MEDIUM")
    return (hits.withColumn("score", score).withColumn("level", level).where(F.col("level").isNotNull())
            .select(F.lit("WASH").alias("kind"), "symbol", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "buy_order_id", "sell_order_id", "score", "level"))


def pump_windows(trades: DataFrame, min_rise=20, min_drop=15, min_volume=5000) -> DataFrame:
    order = F.struct("trade_ts", "trade_id")
    agg = (trades.groupBy("symbol", F.window("trade_ts", "10 minutes"))
           .agg(F.min_by("price", order).cast("double").alias("p0"), F.max_by("price", order).cast("double").alias("p1"),
                F.max("price").cast("double").alias("peak"), F.sum("quantity").alias("volume")))
    rise = F.lit(100.0) * (F.col("peak") / F.col("p0") - 1)
    drop = F.lit(100.0) * (F.col("peak") / F.col("p1") - 1)
    hits = agg.withColumn("rise", rise).withColumn("drop", drop).where(
        (F.col("rise") > min_rise) & (F.col("drop") > min_drop) & (F.col("volume") > min_volume))
    return hits.select(F.lit("PUMP").alias("kind"), "symbol", F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"), F.lit(None).cast("bigint").alias("buy_order_id"),
                       F.lit(None).cast("bigint").alias("sell_order_id"),
                       ((F.col("rise") + F.col("drop")) / 2).alias("score"), F.lit(None).cast("string").alias("level"))


def market_anomaly_alerts(trades: DataFrame) -> DataFrame:
    """Wash-trading and pump-and-dump windows as one alert feed."""
    return wash_windows(trades).unionByName(pump_windows(trades))


def first_level_price(side: str):
    return F.try_element_at(F.col(side), F.lit(1)).getField("price")


def enrich_trades_asof(trades: DataFrame, books: DataFrame) -> DataFrame:
    """Attach each trade's latest quote of its symbol at trade time (as-of join)."""
    quote = F.struct(F.col("snapshot_ts").alias("quote_ts"), first_level_price("bids").alias("bid"),
                     first_level_price("asks").alias("ask"))
    joined = asof_join(trades, books, ["symbol"], "trade_ts", ["trade_id"], "snapshot_ts", ["sequence"], quote,
                       out="q", bucket_seconds=600)
    return (joined.withColumn("amount", notional().cast("decimal(37,16)"))
            .withColumn("quote_ts", F.col("q.quote_ts")).withColumn("bid", F.col("q.bid"))
            .withColumn("ask", F.col("q.ask")).withColumn("enriched", F.col("q").isNotNull()))


def latest_order_book(books: DataFrame, trades: DataFrame, as_of, expire_minutes: int = 5) -> DataFrame:
    end = F.lit(as_of).cast("timestamp")
    snap = F.struct("snapshot_ts", "sequence", "bids", "asks")
    latest = (books.where(F.col("snapshot_ts") <= end).groupBy("symbol")
              .agg(F.max_by(snap, F.struct("snapshot_ts", "sequence")).alias("s")).select("symbol", "s.*"))
    after = (trades.where(F.col("trade_ts") <= end).select("symbol", "trade_ts")
             .join(latest.select("symbol", "snapshot_ts"), "symbol")
             .where(F.col("trade_ts") > F.col("snapshot_ts"))
             .groupBy("symbol").agg(F.count(F.lit(1)).alias("trade_count_since"), F.max("trade_ts").alias("last_trade")))
    out = (latest.join(after, "symbol", "left")
           .withColumn("trade_count_since", F.coalesce("trade_count_since", F.lit(0)))
           .withColumn("last_update", F.greatest("snapshot_ts", "last_trade")))
    return out.where(F.col("last_update") >= end - F.expr(f"INTERVAL {expire_minutes} MINUTES"))


def _side_volume(side: str):
    return F.coalesce(F.aggregate(F.col(side), F.lit(0).cast("decimal(28,8)"),
                                  lambda acc, x: (acc + F.coalesce(x.getField("size"), F.lit(0))).cast("decimal(28,8)")),
                      F.lit(0))


def order_book_stats(books: DataFrame) -> DataFrame:
    bid = F.coalesce(first_level_price("bids"), F.lit(0))
    ask = F.coalesce(first_level_price("asks"), F.lit(0))
    out = books.withColumn("best_bid", bid).withColumn("best_ask", ask)
    both = (F.col("best_bid") > 0) & (F.col("best_ask") > 0)
    out = out.withColumn("spread", F.when(both, F.col("best_ask") - F.col("best_bid")).otherwise(F.lit(0)))
    pct = F.lit(100.0) * F.round(F.col("spread") / F.col("best_bid"), 4).cast("double")
    out = out.withColumn("spread_pct", F.when(F.col("spread") > 0, pct).otherwise(F.lit(0.0)))
    out = (out.withColumn("bid_volume", _side_volume("bids")).withColumn("ask_volume", _side_volume("asks"))
           .withColumn("bid_levels", F.coalesce(F.size("bids"), F.lit(0)))
           .withColumn("ask_levels", F.coalesce(F.size("asks"), F.lit(0))))
    ratio = F.round(F.col("bid_volume") / F.col("ask_volume"), 4).cast("double")
    return out.withColumn("volume_ratio", F.when(F.col("ask_volume") == 0, F.lit(0.0)).otherwise(ratio))


def daily_trade_metrics(trades: DataFrame) -> DataFrame:
    return (trades.withColumn("trade_date", F.to_date("trade_ts"))
            .groupingSets([["trade_date", "symbol"], ["trade_date"]], "trade_date", "symbol")
            .agg(F.count(F.lit(1)).alias("trade_count"), F.sum(notional()).alias("notional")))


def daily_order_metrics(orders: DataFrame) -> DataFrame:
    rows = (orders.withColumn("event_date", F.to_date("event_ts"))
            .withColumn("side_type", F.concat_ws("_", "side", "order_type")))
    gid = F.grouping_id()
    agg = (rows.groupingSets([["event_date"], ["event_date", "symbol"], ["event_date", "symbol", "status"],
                              ["event_date", "symbol", "side_type"]], "event_date", "symbol", "status", "side_type")
           .agg(F.count(F.lit(1)).alias("event_count"), gid.alias("gid")))
    name = (F.when(F.col("gid") == 7, "all").when(F.col("gid") == 3, "symbol").when(F.col("gid") == 1, "symbol_status")
            .otherwise("symbol_side_type"))
    return agg.withColumn("grouping", name)


def daily_active_traders(trades: DataFrame, orders: DataFrame) -> DataFrame:
    t = trades.select(F.to_date("trade_ts").alias("activity_date"), "user_id", F.lit(1).alias("src"))
    o = orders.select(F.to_date("event_ts").alias("activity_date"), "user_id", F.lit(2).alias("src"))
    both = t.unionByName(o).distinct()
    per_user = both.groupBy("activity_date", "user_id").agg(F.max(F.col("src") == 1).alias("in_t"),
                                                            F.max(F.col("src") == 2).alias("in_o"))
    known = F.col("user_id").isNotNull()
    return per_user.groupBy("activity_date").agg(
        F.count_if(known).alias("active_traders"), F.count_if(known & F.col("in_t")).alias("trade_users"),
        F.count_if(known & F.col("in_o")).alias("order_users"))


def symbol_ticker(trades: DataFrame) -> DataFrame:
    return (trades.groupBy("symbol", F.to_date("trade_ts").alias("trade_date"))
            .agg(F.max_by("price", F.struct("trade_ts", "trade_id")).alias("last_price"),
                 F.max("price").alias("high_price"), F.min("price").alias("low_price"),
                 F.count(F.lit(1)).alias("trade_count"), F.sum(notional()).alias("notional")))


def order_fill_status(orders: DataFrame) -> DataFrame:
    """Current state of every order: its latest event, terminal states winning ties."""
    rank = F.when(F.col("status").isin("FILLED", "CANCELLED"), 2).when(F.col("status") == "PARTIAL", 1).otherwise(0)
    cols = ["symbol", "status", "quantity", "price", "filled_quantity"]
    cur = (orders.withColumn("_rank", rank).groupBy("order_id")
           .agg(F.max_by(F.struct(*cols), F.struct("event_ts", "_rank", "status")).alias("c")).select("order_id", "c.*"))
    filled = F.coalesce(F.col("filled_quantity"), F.lit(0)).cast("decimal(18,8)")
    cur = cur.withColumn("filled", filled).withColumn("remaining", F.col("quantity") - F.col("filled"))
    pct = F.lit(100.0) * F.round(F.col("filled") / F.col("quantity"), 4).cast("double")
    state = (F.when(F.col("filled") == F.col("quantity"), "FILLED")
             .when((F.col("filled") > 0) & (F.col("filled") < F.col("quantity")), "PARTIAL").otherwise("UNFILLED"))
    return (cur.withColumn("notional", notional())
            .withColumn("fill_pct", F.when(F.col("quantity") != 0, pct))
            .withColumn("fill_state", state).withColumn("is_active", F.col("status").isin("OPEN", "PARTIAL")))


def _side_invalid():
    return ~F.coalesce(F.trim("side").isin("BUY", "SELL"), F.lit(False))


def _not_positive(c: str):
    return ~F.coalesce(F.col(c) > 0, F.lit(False))


def validate_market_events(orders: DataFrame, trades: DataFrame) -> DataFrame:
    """Every failed field rule of every raw order and trade row."""
    def errors(checks):
        return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda e: e.isNotNull())

    o = orders.select(F.lit("order").alias("source"), F.col("order_id").alias("id"), "event_ts", errors([
        ("missing_id", F.col("order_id").isNull()), ("missing_symbol", blank("symbol")),
        ("missing_type", blank("order_type")), ("missing_user", F.col("user_id").isNull()),
        ("invalid_side", _side_invalid()), ("nonpositive_quantity", _not_positive("quantity")),
        ("nonpositive_price", _not_positive("price"))]).alias("errors"))
    t = trades.select(F.lit("trade").alias("source"), F.col("trade_id").alias("id"),
                      F.col("trade_ts").alias("event_ts"), errors([
                          ("missing_id", F.col("trade_id").isNull()), ("missing_symbol", blank("symbol")),
                          ("invalid_side", _side_invalid()), ("nonpositive_quantity", _not_positive("quantity")),
                          ("nonpositive_price", _not_positive("price"))]).alias("errors"))
    return o.unionByName(t).withColumn("valid", F.size("errors") == 0)


def unusual_traders(trades: DataFrame, as_of, days: int = 7, min_notional=1_000_000, min_trades: int = 1000) -> DataFrame:
    end = F.lit(as_of).cast("timestamp")
    recent = trades.where(F.col("user_id").isNotNull() & (F.col("trade_ts") >= end - F.expr(f"INTERVAL {days} DAYS"))
                          & (F.col("trade_ts") < end))
    agg = recent.groupBy("user_id").agg(F.count(F.lit(1)).alias("trade_count"), F.sum(notional()).alias("notional"))
    return agg.where((F.col("notional") > min_notional) | (F.col("trade_count") > min_trades))


def normalized_books(books: DataFrame) -> DataFrame:
    return books.distinct().withColumn("symbol", norm_upper("symbol"))


def change_events(rows: DataFrame, table: str, key: str, changed_at: str) -> DataFrame:
    """Each row as a change of the record ``key``: an INSERT where its status is OPEN, else an UPDATE."""
    operation = F.when(norm_upper("status") == "OPEN", "INSERT").otherwise("UPDATE")
    return rows.select(F.col(key).cast("string").alias("message_key"), operation.alias("operation"), F.lit(table).alias("table_name"),
                       F.struct(*rows.columns).alias("data"), F.col(changed_at).alias("changed_at"))


def order_executions(orders: DataFrame, trades: DataFrame) -> DataFrame:
    """Every order beside the trades that executed it, and how far its reported fill is from them.

    A trade executes the orders it names as buyer and as seller, once if both are the same. Orders
    without trades stay, with a quantity of 0; trades of unknown orders are left out.
    """
    named = F.array_distinct(F.array("buy_order_id", "sell_order_id"))
    fills = (trades.select(F.explode(named).alias("order_id"), "quantity", notional().alias("value"), "trade_ts")
             .where(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("trade_count"), F.sum("quantity").alias("executed"), F.sum("value").alias("value"),
                  F.min("trade_ts").alias("first_fill_ts"), F.max("trade_ts").alias("last_fill_ts")))
    reported = orders.groupBy("order_id").agg(F.coalesce(F.max("filled_quantity"), F.lit(0)).alias("reported_quantity"))
    executed = F.coalesce("executed", F.lit(0))
    return reported.join(fills, "order_id", "left").select(
        "order_id", F.coalesce("trade_count", F.lit(0)).alias("trade_count"), executed.alias("executed_quantity"),
        (F.col("value").cast("double") / F.col("executed").cast("double")).alias("avg_fill_price"), "first_fill_ts",
        "last_fill_ts", "reported_quantity", (executed - F.col("reported_quantity")).alias("difference"))
