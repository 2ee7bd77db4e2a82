"""Crypto-exchange jobs: candles, movers, order books, indicators, surveillance and portfolio risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import conform, norm_upper
from tessera.operators import indicators as ind
from tessera.operators import market as mk
from tessera.operators import risk
from tessera.operators import surveillance as sv
from tessera.session import job_dir
from tessera.sources.inputs import distinct_orders, distinct_trades, priced_trades
from tessera.sources.tables import read_table, stream_table
from tessera.streaming import stores, windows
from tessera.streaming.jobs import encode

AS_OF = "2025-03-31 00:00:00"


def _raw_trades(spark, base) -> DataFrame:
    return read_table(spark, base, "trades")


def _trades(spark, base) -> DataFrame:
    return priced_trades(_raw_trades(spark, base))


def _orders(spark, base) -> DataFrame:
    return distinct_orders(read_table(spark, base, "market_orders"))


def _books(spark, base) -> DataFrame:
    return read_table(spark, base, "book_snapshots").distinct().withColumn("symbol", norm_upper("symbol"))


def _user_trades(spark, base) -> DataFrame:
    return sv.user_trades(distinct_trades(_raw_trades(spark, base)))


_T = """
WITH t AS (SELECT * REPLACE (upper(trim(symbol)) AS symbol, upper(trim(side)) AS side) FROM (SELECT DISTINCT * FROM trades)),
  pt AS (SELECT * FROM t WHERE price IS NOT NULL AND quantity > 0)
"""
_O = """
WITH o AS (SELECT * REPLACE (upper(trim(symbol)) AS symbol, upper(trim(side)) AS side,
                             upper(trim(order_type)) AS order_type, upper(trim(status)) AS status)
           FROM (SELECT DISTINCT * FROM market_orders))
"""

CANDLE_COLS = ("symbol string, window_start timestamp, window_end timestamp, trade_count bigint, volume decimal(28,8), "
               "notional double, open decimal(18,8), high decimal(18,8), low decimal(18,8), close decimal(18,8), "
               "avg_price double, price_stddev double, price_change decimal(19,8), change_pct double")


def candles(spark: SparkSession, base: str) -> DataFrame:
    return windows.trade_candles(_raw_trades(spark, base))


def trade_candles(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One-minute OHLC candles; with ``out`` they are also written as the bars table."""
    result = conform(candles(spark, base), CANDLE_COLS)
    if out:
        result.write.mode("overwrite").partitionBy("symbol").parquet(out)
    return result


_CANDLES = _T + """
, c AS (SELECT symbol, time_bucket(INTERVAL '1 minute', trade_ts) AS window_start, count(*) AS trade_count,
               sum(quantity) AS volume, sum(quantity::DOUBLE * price::DOUBLE) AS notional,
               arg_min(price, (trade_ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
               arg_max(price, (trade_ts, trade_id)) AS close, avg(price::DOUBLE) AS avg_price,
               stddev_samp(price::DOUBLE) AS price_stddev
        FROM pt GROUP BY 1, 2),
  cc AS (SELECT *, window_start + INTERVAL '1 minute' AS window_end, close - open AS price_change,
                CASE WHEN open > 0 THEN 100.0 * (close - open)::DOUBLE / open::DOUBLE ELSE 0 END AS change_pct FROM c)
"""

TRADE_CANDLES_SQL = _CANDLES + """
SELECT symbol, window_start, window_end, trade_count, volume, notional, open, high, low, close, avg_price, price_stddev,
       price_change, change_pct FROM cc
"""


def top_movers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return conform(mk.top_movers(candles(spark, base), k),
                   "window_start timestamp, kind string, rank int, symbol string, candle_start timestamp, "
                   "change_pct double, notional double, close decimal(18,8)")


TOP_MOVERS_SQL = _CANDLES + """
, m AS (SELECT time_bucket(INTERVAL '15 minutes', window_start) AS w, CASE WHEN change_pct > 0 THEN 'GAINER' ELSE 'LOSER' END AS kind,
               symbol, window_start AS candle_start, change_pct, notional, close FROM cc WHERE change_pct <> 0),
  r AS (SELECT *, row_number() OVER (PARTITION BY w, kind ORDER BY CASE WHEN kind = 'GAINER' THEN -change_pct ELSE change_pct END,
                                    symbol, candle_start) AS rank FROM m)
SELECT w AS window_start, kind, rank, symbol, candle_start, change_pct, notional, close FROM r WHERE rank <= 10
"""


def market_breadth(spark: SparkSession, base: str) -> DataFrame:
    return conform(mk.market_breadth(candles(spark, base)),
                   "window_start timestamp, gainers int, losers int, sentiment string")


MARKET_BREADTH_SQL = _CANDLES + """
SELECT time_bucket(INTERVAL '15 minutes', window_start) AS window_start,
       least(10, count(*) FILTER (WHERE change_pct > 0)) AS gainers, least(10, count(*) FILTER (WHERE change_pct < 0)) AS losers,
       CASE WHEN least(10, count(*) FILTER (WHERE change_pct > 0)) > least(10, count(*) FILTER (WHERE change_pct < 0)) THEN 'BULLISH'
            WHEN least(10, count(*) FILTER (WHERE change_pct > 0)) < least(10, count(*) FILTER (WHERE change_pct < 0)) THEN 'BEARISH'
            ELSE 'NEUTRAL' END AS sentiment
FROM cc GROUP BY 1
"""


def order_imbalance(spark: SparkSession, base: str) -> DataFrame:
    return conform(windows.order_imbalance(read_table(spark, base, "market_orders")),
                   "symbol string, window_start timestamp, buy_quantity decimal(28,8), sell_quantity decimal(28,8), "
                   "buy_value double, sell_value double, buy_count bigint, sell_count bigint, avg_buy_price double, "
                   "avg_sell_price double, buy_sell_ratio double, pressure double")


ORDER_IMBALANCE_SQL = _O + """
, a AS (SELECT symbol, time_bucket(INTERVAL '30 seconds', event_ts) AS window_start,
               sum(quantity) FILTER (WHERE side = 'BUY') AS bq, sum(quantity) FILTER (WHERE side = 'SELL') AS sq,
               sum((quantity::DECIMAL(19,8) * price)::DOUBLE) FILTER (WHERE side = 'BUY') AS bv,
               sum((quantity::DECIMAL(19,8) * price)::DOUBLE) FILTER (WHERE side = 'SELL') AS sv,
               count(*) FILTER (WHERE side = 'BUY') AS bc, count(*) FILTER (WHERE side = 'SELL') AS sc,
               avg(price::DOUBLE) FILTER (WHERE side = 'BUY') AS ab, avg(price::DOUBLE) FILTER (WHERE side = 'SELL') AS asl
        FROM o WHERE status = 'OPEN' GROUP BY 1, 2)
SELECT symbol, window_start, bq AS buy_quantity, sq AS sell_quantity, bv AS buy_value, sv AS sell_value, bc AS buy_count,
       sc AS sell_count, ab AS avg_buy_price, asl AS avg_sell_price,
       CASE WHEN coalesce(bq, 0) = 0 THEN NULL WHEN coalesce(sq, 0) = 0 THEN 999.0 ELSE bq::DOUBLE / sq::DOUBLE END AS buy_sell_ratio,
       coalesce(bv, 0) - coalesce(sv, 0) AS pressure FROM a
"""


def whale_orders(spark: SparkSession, base: str) -> DataFrame:
    return conform(mk.whale_orders(_orders(spark, base)),
                   "order_id bigint, symbol string, side string, user_id bigint, event_ts timestamp, "
                   "quantity decimal(18,8), notional double, impact double, whale_type string")


WHALE_ORDERS_SQL = _O + """
, w AS (SELECT *, (quantity::DECIMAL(19,8) * price)::DOUBLE AS notional FROM o WHERE status = 'OPEN')
SELECT order_id, symbol, side, user_id, event_ts, quantity, notional,
       CASE WHEN side = 'BUY' THEN 0.001 * notional WHEN side = 'SELL' THEN -0.001 * notional END AS impact,
       CASE WHEN notional > 1000000 THEN 'MEGA_WHALE' WHEN notional > 500000 THEN 'LARGE_WHALE' ELSE 'WHALE' END AS whale_type
FROM w WHERE quantity > 1000 OR coalesce(notional > 100000, false)
"""


def volume_buckets(spark: SparkSession, base: str) -> DataFrame:
    return conform(windows.volume_buckets(_raw_trades(spark, base)),
                   "symbol string, window_start timestamp, notional double, trade_count bigint, avg_size double, "
                   "level string, alert boolean")


VOLUME_BUCKETS_SQL = _T + """
, v AS (SELECT symbol, time_bucket(INTERVAL '1 minute', trade_ts) AS window_start, sum((quantity::DECIMAL(19,8) * price)::DOUBLE) AS notional,
               count(*) AS trade_count, avg(quantity::DOUBLE) AS avg_size FROM pt GROUP BY 1, 2)
SELECT *, CASE WHEN notional > 1000000 THEN 'VERY_HIGH' WHEN notional > 500000 THEN 'HIGH' WHEN notional > 100000 THEN 'MEDIUM'
               ELSE 'LOW' END AS level, notional > 500000 AS alert FROM v
"""


def market_anomaly_alerts(spark: SparkSession, base: str) -> DataFrame:
    return conform(mk.market_anomaly_alerts(_trades(spark, base)),
                   "kind string, symbol string, window_start timestamp, window_end timestamp, buy_order_id bigint, "
                   "sell_order_id bigint, score double, level string")


MARKET_ANOMALY_ALERTS_SQL = _T + """
, w AS (SELECT symbol, buy_order_id, sell_order_id, time_bucket(INTERVAL '5 minutes', trade_ts) AS ws, count(*) AS n,
               count(DISTINCT price) AS p, sum(quantity) AS v FROM pt GROUP BY 1, 2, 3, 4),
  ws AS (SELECT *, 100.0 * n / p AS score FROM w WHERE n > 50 AND p < 3 AND v > 10000),
  p AS (SELECT symbol, time_bucket(INTERVAL '10 minutes', trade_ts) AS ws, arg_min(price, (trade_ts, trade_id))::DOUBLE AS p0,
               arg_max(price, (trade_ts, trade_id))::DOUBLE AS p1, max(price)::DOUBLE AS peak, sum(quantity) AS v
        FROM pt GROUP BY 1, 2),
  pr AS (SELECT *, 100.0 * (peak / p0 - 1) AS rise, 100.0 * (peak / p1 - 1) AS dr FROM p)
SELECT 'WASH' AS kind, symbol, ws AS window_start, ws + INTERVAL '5 minutes' AS window_end, buy_order_id, sell_order_id, score,
       CASE WHEN score > 500 THEN 'HIGH' ELSE 'MEDIUM' END AS level FROM ws WHERE score > 200
UNION ALL
SELECT 'PUMP', symbol, ws, ws + INTERVAL '10 minutes', NULL, NULL, (rise + dr) / 2, NULL FROM pr
WHERE rise > 20 AND dr > 15 AND v > 5000
"""


def enrich_trades_asof(spark: SparkSession, base: str) -> DataFrame:
    trades = distinct_trades(_raw_trades(spark, base))
    return conform(mk.enrich_trades_asof(trades, _books(spark, base)),
                   "trade_id bigint, symbol string, trade_ts timestamp, amount decimal(37,16), quote_ts timestamp, "
                   "bid decimal(18,8), ask decimal(18,8), enriched boolean")


ENRICH_TRADES_ASOF_SQL = _T + """
, b AS (SELECT * REPLACE (upper(trim(symbol)) AS symbol) FROM (SELECT DISTINCT * FROM book_snapshots)),
  b1 AS (SELECT symbol, snapshot_ts, sequence, bids[1].price AS bid, asks[1].price AS ask,
                row_number() OVER (PARTITION BY symbol, snapshot_ts ORDER BY sequence DESC) AS rn FROM b),
  b2 AS (SELECT * FROM b1 WHERE rn = 1)
SELECT t.trade_id, t.symbol, t.trade_ts, t.quantity::DECIMAL(19,8) * t.price AS amount, b2.snapshot_ts AS quote_ts,
       b2.bid, b2.ask, b2.snapshot_ts IS NOT NULL AS enriched
FROM t ASOF LEFT JOIN b2 ON t.symbol = b2.symbol AND t.trade_ts >= b2.snapshot_ts
"""


def latest_order_book(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    trades = distinct_trades(_raw_trades(spark, base))
    return conform(mk.latest_order_book(_books(spark, base), trades, as_of),
                   "symbol string, snapshot_ts timestamp, sequence bigint, last_update timestamp, trade_count_since bigint, "
                   "bids array<struct<price:decimal(18,8),size:decimal(18,8),num_orders:int>>, "
                   "asks array<struct<price:decimal(18,8),size:decimal(18,8),num_orders:int>>")


LATEST_ORDER_BOOK_SQL = _T + """
, b AS (SELECT * REPLACE (upper(trim(symbol)) AS symbol) FROM (SELECT DISTINCT * FROM book_snapshots)
        WHERE snapshot_ts <= TIMESTAMPTZ '2025-03-31 00:00:00+00'),
  l AS (SELECT symbol, arg_max(snapshot_ts, (snapshot_ts, sequence)) AS snapshot_ts, arg_max(sequence, (snapshot_ts, sequence)) AS sequence,
               arg_max(bids, (snapshot_ts, sequence)) AS bids, arg_max(asks, (snapshot_ts, sequence)) AS asks FROM b GROUP BY 1),
  a AS (SELECT l.symbol, count(t.trade_id) AS n, max(t.trade_ts) AS lt FROM l LEFT JOIN t ON t.symbol = l.symbol
        AND t.trade_ts > l.snapshot_ts AND t.trade_ts <= TIMESTAMPTZ '2025-03-31 00:00:00+00' GROUP BY 1)
SELECT l.symbol, snapshot_ts, sequence, greatest(snapshot_ts, coalesce(lt, snapshot_ts)) AS last_update, n AS trade_count_since,
       bids, asks
FROM l JOIN a USING (symbol)
WHERE greatest(snapshot_ts, coalesce(lt, snapshot_ts)) >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 5 MINUTE
"""


def order_book_stats(spark: SparkSession, base: str) -> DataFrame:
    books = read_table(spark, base, "book_snapshots").distinct()
    return conform(mk.order_book_stats(books),
                   "symbol string, snapshot_ts timestamp, sequence bigint, best_bid decimal(18,8), best_ask decimal(18,8), "
                   "spread decimal(19,8), spread_pct double, bid_volume decimal(28,8), ask_volume decimal(28,8), "
                   "bid_levels int, ask_levels int, volume_ratio double")


ORDER_BOOK_STATS_SQL = """
WITH b AS (SELECT *, coalesce(bids[1].price, 0) AS bb, coalesce(asks[1].price, 0) AS ba,
                  coalesce(list_sum(list_transform(bids, lambda x: coalesce(x.size, 0))), 0) AS bv,
                  coalesce(list_sum(list_transform(asks, lambda x: coalesce(x.size, 0))), 0) AS av
           FROM (SELECT DISTINCT * FROM book_snapshots)),
  s AS (SELECT *, CASE WHEN bb > 0 AND ba > 0 THEN ba - bb ELSE 0 END AS spread FROM b)
SELECT symbol, snapshot_ts, sequence, bb AS best_bid, ba AS best_ask, spread,
       CASE WHEN spread > 0 THEN 100 * round(spread::DECIMAL(38,18) / bb, 4)::DOUBLE ELSE 0 END AS spread_pct,
       bv AS bid_volume, av AS ask_volume, coalesce(len(bids), 0) AS bid_levels, coalesce(len(asks), 0) AS ask_levels,
       CASE WHEN av = 0 THEN 0 ELSE round(bv::DECIMAL(38,18) / av, 4)::DOUBLE END AS volume_ratio
FROM s
"""


def daily_trade_metrics(spark: SparkSession, base: str) -> DataFrame:
    return conform(mk.daily_trade_metrics(_trades(spark, base)),
                   "trade_date date, symbol string, trade_count bigint, notional decimal(38,16)")


DAILY_TRADE_METRICS_SQL = _T + """
SELECT trade_ts::DATE AS trade_date, symbol, count(*) AS trade_count, sum(quantity::DECIMAL(19,8) * price) AS notional
FROM pt GROUP BY GROUPING SETS ((1, symbol), (1))
"""


def daily_order_metrics(spark: SparkSession, base: str) -> DataFrame:
    return conform(mk.daily_order_metrics(_orders(spark, base)),
                   "event_date date, grouping string, symbol string, status string, side_type string, event_count bigint")


DAILY_ORDER_METRICS_SQL = _O + """
, x AS (SELECT event_ts::DATE AS d, symbol, status, concat_ws('_', side, order_type) AS st FROM o)
SELECT d AS event_date, 'all' AS grouping, NULL AS symbol, NULL AS status, NULL AS side_type, count(*) AS event_count FROM x GROUP BY 1
UNION ALL SELECT d, 'symbol', symbol, NULL, NULL, count(*) FROM x GROUP BY d, symbol
UNION ALL SELECT d, 'symbol_status', symbol, status, NULL, count(*) FROM x GROUP BY d, symbol, status
UNION ALL SELECT d, 'symbol_side_type', symbol, NULL, st, count(*) FROM x GROUP BY d, symbol, st
"""


def daily_active_traders(spark: SparkSession, base: str) -> DataFrame:
    return conform(mk.daily_active_traders(_raw_trades(spark, base), read_table(spark, base, "market_orders")),
                   "activity_date date, active_traders bigint, trade_users bigint, order_users bigint")


DAILY_ACTIVE_TRADERS_SQL = """
WITH u AS (SELECT trade_ts::DATE AS d, user_id, 1 AS s FROM trades UNION ALL SELECT event_ts::DATE, user_id, 2 FROM market_orders)
SELECT d AS activity_date, count(DISTINCT user_id) AS active_traders, count(DISTINCT user_id) FILTER (WHERE s = 1) AS trade_users,
       count(DISTINCT user_id) FILTER (WHERE s = 2) AS order_users FROM u GROUP BY 1
"""


def symbol_ticker(spark: SparkSession, base: str) -> DataFrame:
    return conform(mk.symbol_ticker(_trades(spark, base)),
                   "symbol string, trade_date date, last_price decimal(18,8), high_price decimal(18,8), "
                   "low_price decimal(18,8), trade_count bigint, notional decimal(38,16)")


SYMBOL_TICKER_SQL = _T + """
SELECT symbol, trade_ts::DATE AS trade_date, arg_max(price, (trade_ts, trade_id)) AS last_price, max(price) AS high_price,
       min(price) AS low_price, count(*) AS trade_count, sum(quantity::DECIMAL(19,8) * price) AS notional FROM pt GROUP BY 1, 2
"""


def order_fill_status(spark: SparkSession, base: str) -> DataFrame:
    return conform(mk.order_fill_status(_orders(spark, base)),
                   "order_id bigint, symbol string, status string, quantity decimal(18,8), filled decimal(18,8), "
                   "remaining decimal(19,8), notional decimal(37,16), fill_pct double, fill_state string, is_active boolean")


ORDER_FILL_STATUS_SQL = _O + """
, c AS (SELECT order_id, arg_max(o, (event_ts, CASE WHEN status IN ('FILLED', 'CANCELLED') THEN 2 WHEN status = 'PARTIAL' THEN 1
                                                   ELSE 0 END, status)) AS r FROM o GROUP BY 1),
  f AS (SELECT order_id, r.symbol, r.status, r.quantity, coalesce(r.filled_quantity, 0) AS filled, r.price FROM c)
SELECT order_id, symbol, status, quantity, filled, quantity - filled AS remaining, quantity::DECIMAL(19,8) * price AS notional,
       CASE WHEN quantity <> 0 THEN 100 * round(filled::DECIMAL(38,18) / quantity, 4)::DOUBLE END AS fill_pct,
       CASE WHEN filled = quantity THEN 'FILLED' WHEN filled > 0 AND filled < quantity THEN 'PARTIAL' ELSE 'UNFILLED' END AS fill_state,
       status IN ('OPEN', 'PARTIAL') AS is_active FROM f
"""


def validate_market_events(spark: SparkSession, base: str, quarantine_out: str | None = None) -> DataFrame:
    """Field checks of every raw order and trade row; with ``quarantine_out`` invalid rows are written there."""
    checked = mk.validate_market_events(read_table(spark, base, "market_orders"), _raw_trades(spark, base))
    if quarantine_out:
        checked.where(~F.col("valid")).write.mode("overwrite").parquet(quarantine_out)
    return conform(checked, "source string, id bigint, event_ts timestamp, errors array<string>, valid boolean")


def unusual_traders(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    end = F.lit(as_of).cast("timestamp")
    recent = _raw_trades(spark, base).where((F.col("trade_ts") >= end - F.expr(f"INTERVAL {days} DAYS"))
                                            & (F.col("trade_ts") < end))
    return conform(mk.unusual_traders(priced_trades(recent), as_of, days),
                   "user_id bigint, trade_count bigint, notional decimal(38,16)")


UNUSUAL_TRADERS_SQL = _T + """
SELECT user_id, count(*) AS trade_count, sum(quantity::DECIMAL(19,8) * price) AS notional FROM pt
WHERE user_id IS NOT NULL AND trade_ts >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 7 DAY
  AND trade_ts < TIMESTAMPTZ '2025-03-31 00:00:00+00'
GROUP BY 1 HAVING sum(quantity::DECIMAL(19,8) * price) > 1000000 OR count(*) > 1000
"""

# --- indicators ------------------------------------------------------------------------

BAR = "symbol string, bar_ts timestamp, close decimal(18,8)"


def bars(spark: SparkSession, base: str) -> DataFrame:
    """Hourly bars rolled up from the one-minute candles."""
    return ind.bars_from_candles(candles(spark, base))


_BARS = _T + """
, bars AS (SELECT symbol, date_trunc('hour', trade_ts) AS bar_ts, arg_min(price, (trade_ts, trade_id)) AS open, max(price) AS high,
                  min(price) AS low, arg_max(price, (trade_ts, trade_id)) AS close, sum(quantity) AS volume FROM pt GROUP BY 1, 2),
  nb AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_ts) AS n FROM bars)
"""


def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    return conform(ind.with_moving_averages(bars(spark, base)),
                   BAR + ", sma20 double, sma50 double, ema12 double, ema26 double, macd double, macd_signal double, "
                   "macd_hist double")


def rsi(spark: SparkSession, base: str) -> DataFrame:
    return conform(ind.with_rsi(bars(spark, base)), BAR + ", rsi double")


RSI_SQL = _BARS + """
, c AS (SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY bar_ts) AS ch FROM nb),
  g AS (SELECT *, sum(CASE WHEN ch > 0 THEN ch ELSE 0 END) OVER w / 14.0 AS gain,
               sum(CASE WHEN ch < 0 THEN -ch ELSE 0 END) OVER w / 14.0 AS loss
        FROM c WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, bar_ts, close, CASE WHEN n < 15 THEN 50.0 WHEN loss = 0 THEN 100.0
                                   ELSE 100.0 - 100.0 / (1 + gain::DOUBLE / loss::DOUBLE) END AS rsi FROM g
"""


def bollinger(spark: SparkSession, base: str, n: int = 20, k: float = 2.0) -> DataFrame:
    return conform(ind.with_bollinger(bars(spark, base), n, k), BAR + ", middle double, upper double, lower double")


BOLLINGER_SQL = _BARS + """
, s AS (SELECT *, avg(close::DOUBLE) OVER w AS m, stddev_samp(close::DOUBLE) OVER w AS sd
        FROM nb WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, bar_ts, close, CASE WHEN n >= 20 THEN m END AS middle, CASE WHEN n >= 20 THEN m + 2 * sd END AS upper,
       CASE WHEN n >= 20 THEN m - 2 * sd END AS lower FROM s
"""


def stochastic(spark: SparkSession, base: str) -> DataFrame:
    return conform(ind.with_stochastic(bars(spark, base)), BAR + ", pct_k double, pct_d double")


STOCHASTIC_SQL = _BARS + """
, s AS (SELECT *, min(low) OVER w AS lo, max(high) OVER w AS hi
        FROM nb WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
  k AS (SELECT *, CASE WHEN n < 14 THEN 50.0 WHEN hi <> lo THEN 100.0 * (close - lo)::DOUBLE / (hi - lo)::DOUBLE END AS pct_k FROM s)
SELECT symbol, bar_ts, close, pct_k, CASE WHEN n < 14 THEN 50.0 ELSE 0.8 * pct_k END AS pct_d FROM k
"""


def volume_indicators(spark: SparkSession, base: str) -> DataFrame:
    return conform(ind.with_volume_indicators(bars(spark, base)),
                   BAR + ", volume decimal(28,8), volume_sma double, volume_ratio double")


VOLUME_INDICATORS_SQL = _BARS + """
, s AS (SELECT *, round(avg(volume) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 8) AS m
        FROM nb)
SELECT symbol, bar_ts, close, volume, CASE WHEN n >= 20 THEN m::DOUBLE ELSE 0.0 END AS volume_sma,
       CASE WHEN n < 2 OR m = 0 THEN 1.0 ELSE round(volume::DECIMAL(38,18) / m, 4)::DOUBLE END AS volume_ratio FROM s
"""


def market_condition(spark: SparkSession, base: str) -> DataFrame:
    return conform(ind.with_market_condition(bars(spark, base)), BAR + ", condition string")


MARKET_CONDITION_SQL = _BARS + """
, s AS (SELECT *, avg(close) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s10,
               avg(close) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20 FROM nb)
SELECT symbol, bar_ts, close, CASE WHEN n < 20 THEN 'UNKNOWN' WHEN s10 > 1.05 * s20 THEN 'BULLISH'
                                   WHEN s10 < 0.95 * s20 THEN 'BEARISH' ELSE 'SIDEWAYS' END AS condition FROM s
"""


def trading_signal(spark: SparkSession, base: str) -> DataFrame:
    return conform(ind.trading_signal(bars(spark, base)),
                   BAR + ", signal string, strength string, confidence int, target_price double, stop_loss double, reason string")


def signal_quality(spark: SparkSession, base: str) -> DataFrame:
    return conform(ind.signal_quality(bars(spark, base)), BAR + ", points int, strength string, confidence int")


def portfolio_recommendations(spark: SparkSession, base: str, watchlist=None) -> DataFrame:
    signals = ind.trading_signal(bars(spark, base))
    return conform(ind.portfolio_recommendations(signals, watchlist),
                   "buy_count int, sell_count int, outlook string, symbols array<string>")


# --- portfolio risk ------------------------------------------------------------------------

def _positions(spark: SparkSession, base: str, method: str = "average") -> DataFrame:
    return risk.positions(distinct_trades(_raw_trades(spark, base)), method=method)


def positions(spark: SparkSession, base: str, method: str = "average") -> DataFrame:
    return conform(_positions(spark, base, method),
                   "user_id bigint, symbol string, quantity decimal(28,8), average_price decimal(18,8), trade_count bigint")


def _valued(spark: SparkSession, base: str) -> DataFrame:
    return risk.valued_positions(_positions(spark, base), distinct_trades(_raw_trades(spark, base)))


def position_risk(spark: SparkSession, base: str) -> DataFrame:
    return conform(risk.position_risk(_valued(spark, base), read_table(spark, base, "accounts")),
                   "user_id bigint, symbol string, quantity decimal(28,8), mark decimal(18,8), value double, "
                   "unrealized_pnl double, leverage double, risk_level string, margin_required double, liquidation_price double")


def value_at_risk(spark: SparkSession, base: str) -> DataFrame:
    return conform(risk.value_at_risk(_valued(spark, base)),
                   "user_id bigint, exposure double, var95 double, var99 double, positions bigint")


def concentration(spark: SparkSession, base: str) -> DataFrame:
    return conform(risk.concentration(_valued(spark, base)), "user_id bigint, symbol string, value double, share double")


def portfolio_risk_level(spark: SparkSession, base: str) -> DataFrame:
    valued = _valued(spark, base)
    return conform(risk.portfolio_risk_level(risk.value_at_risk(valued), risk.concentration(valued)),
                   "user_id bigint, score int, concentrated_assets int, level string")


def stress_pnl(spark: SparkSession, base: str) -> DataFrame:
    return conform(risk.stress_pnl(_valued(spark, base)), "user_id bigint, scenario string, pnl double, severity string")


def _closes(spark: SparkSession, base: str) -> DataFrame:
    return risk.daily_closes(distinct_trades(_raw_trades(spark, base)))


_CLOSES = _T + """
, dc AS (SELECT symbol, trade_ts::DATE AS day, arg_max(price, (trade_ts, trade_id))::DOUBLE AS close FROM t WHERE price > 0 GROUP BY 1, 2),
  r AS (SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY day) - 1 AS ret FROM dc)
"""


def volatility(spark: SparkSession, base: str) -> DataFrame:
    return conform(risk.volatility(_closes(spark, base)), "symbol string, closes bigint, volatility double")


VOLATILITY_SQL = _CLOSES + """
SELECT symbol, count(*) AS closes, CASE WHEN count(*) < 2 THEN 0.0 ELSE stddev_samp(ret) END AS volatility FROM r GROUP BY 1
"""


def return_correlation(spark: SparkSession, base: str) -> DataFrame:
    return conform(risk.return_correlation(_closes(spark, base)),
                   "symbol_a string, symbol_b string, days bigint, correlation double")


RETURN_CORRELATION_SQL = _CLOSES + """
, s AS (SELECT DISTINCT symbol FROM r)
SELECT x.symbol AS symbol_a, y.symbol AS symbol_b, count(b.ret) AS days,
       CASE WHEN count(b.ret) >= 2 AND var_pop(a.ret) FILTER (b.ret IS NOT NULL) > 0 AND var_pop(b.ret) > 0
            THEN corr(a.ret, b.ret) END AS correlation
FROM s x JOIN s y ON x.symbol < y.symbol LEFT JOIN r a ON a.symbol = x.symbol AND a.ret IS NOT NULL
LEFT JOIN r b ON b.symbol = y.symbol AND b.day = a.day AND b.ret IS NOT NULL GROUP BY 1, 2
"""


def beta(spark: SparkSession, base: str, benchmark: str = "ORBA-USD") -> DataFrame:
    return conform(risk.beta(_closes(spark, base), benchmark), "symbol string, days bigint, beta double")


def max_drawdown(spark: SparkSession, base: str) -> DataFrame:
    return conform(risk.max_drawdown(_closes(spark, base)), "symbol string, max_drawdown double")


MAX_DRAWDOWN_SQL = _CLOSES + """
SELECT symbol, greatest(max(1 - close / pk), 0.0) AS max_drawdown
FROM (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY day ROWS UNBOUNDED PRECEDING) AS pk FROM dc) GROUP BY 1
"""


def sharpe_ratio(spark: SparkSession, base: str, risk_free: float = 0.0) -> DataFrame:
    return conform(risk.sharpe_ratio(_closes(spark, base), risk_free), "symbol string, returns bigint, sharpe double")


SHARPE_RATIO_SQL = _CLOSES + """
SELECT symbol, count(ret) AS returns,
       CASE WHEN count(ret) >= 2 AND stddev_samp(ret) <> 0 THEN avg(ret) / stddev_samp(ret) END AS sharpe FROM r GROUP BY 1
"""

# --- surveillance -----------------------------------------------------------------------------

_UT = _T + """
, ut AS (SELECT *, quantity::DECIMAL(19,8) * price AS amount FROM t WHERE user_id IS NOT NULL)
"""


def wash_trade_pairs(spark: SparkSession, base: str) -> DataFrame:
    return conform(sv.wash_trade_pairs(_user_trades(spark, base)),
                   "user_id bigint, symbol string, first_trade_id bigint, second_trade_id bigint, seconds_apart double, "
                   "qty_gap double, price_gap double")


WASH_TRADE_PAIRS_SQL = _UT + """
, n AS (SELECT *, lead(trade_id) OVER w AS t2, lead(trade_ts) OVER w AS ts2, lead(side) OVER w AS s2,
               lead(quantity) OVER w AS q2, lead(price) OVER w AS p2
        FROM ut WHERE price IS NOT NULL WINDOW w AS (PARTITION BY user_id, symbol ORDER BY trade_ts, trade_id)),
  g AS (SELECT user_id, symbol, trade_id AS first_trade_id, t2 AS second_trade_id,
               (epoch_us(ts2) - epoch_us(trade_ts)) / 1e6 AS seconds_apart, side, s2,
               round(abs(quantity::DOUBLE - q2::DOUBLE) / ((quantity::DOUBLE + q2::DOUBLE) / 2), 4) AS qty_gap,
               round(abs(price::DOUBLE - p2::DOUBLE) / ((price::DOUBLE + p2::DOUBLE) / 2), 4) AS price_gap FROM n WHERE t2 IS NOT NULL)
SELECT user_id, symbol, first_trade_id, second_trade_id, seconds_apart, qty_gap, price_gap FROM g
WHERE seconds_apart <= 300 AND side <> s2 AND qty_gap <= 0.05 AND price_gap <= 0.01
"""


def front_running(spark: SparkSession, base: str) -> DataFrame:
    return conform(sv.front_running(_user_trades(spark, base)),
                   "trade_id bigint, user_id bigint, symbol string, trade_ts timestamp, flagged boolean, "
                   "earliest_small_ts timestamp")


FRONT_RUNNING_SQL = _UT + """
SELECT p.trade_id, p.user_id, p.symbol, p.trade_ts, min(q.trade_ts) IS NOT NULL AS flagged, min(q.trade_ts) AS earliest_small_ts
FROM ut p LEFT JOIN ut q ON q.user_id = p.user_id AND q.symbol = p.symbol AND q.side = p.side AND q.trade_ts < p.trade_ts
  AND q.trade_ts > p.trade_ts - INTERVAL 2 MINUTE AND q.quantity < 0.1 * p.quantity
GROUP BY p.trade_id, p.user_id, p.symbol, p.trade_ts
"""

_UO = """
, uo AS (SELECT * REPLACE (upper(trim(status)) AS status) FROM (SELECT DISTINCT * FROM market_orders) WHERE user_id IS NOT NULL)
"""


def layering(spark: SparkSession, base: str) -> DataFrame:
    return conform(sv.layering(_user_trades(spark, base), _orders(spark, base)),
                   "trade_id bigint, user_id bigint, trade_ts timestamp, order_events bigint, cancelled bigint, flagged boolean")


LAYERING_SQL = _UT + _UO + """
, c AS (SELECT p.trade_id, p.user_id, p.trade_ts, count(o.order_id) AS order_events,
               count(o.order_id) FILTER (WHERE o.status = 'CANCELLED' AND o.event_ts > p.trade_ts - INTERVAL 10 MINUTE) AS cancelled
        FROM ut p LEFT JOIN uo o ON o.user_id = p.user_id AND o.event_ts >= p.trade_ts - INTERVAL 1 HOUR AND o.event_ts <= p.trade_ts
        GROUP BY 1, 2, 3)
SELECT *, cancelled > 10 AND cancelled > 0.7 * order_events AS flagged FROM c
"""


def spoofing(spark: SparkSession, base: str) -> DataFrame:
    return conform(sv.spoofing(_user_trades(spark, base), _orders(spark, base)),
                   "trade_id bigint, user_id bigint, trade_ts timestamp, large_unfilled bigint, recent_trades bigint, "
                   "flagged boolean")


SPOOFING_SQL = _UT + _UO + """
, a AS (SELECT p.trade_id, p.user_id, p.trade_ts, count(o.order_id) AS large_unfilled FROM ut p LEFT JOIN uo o
        ON o.user_id = p.user_id AND o.event_ts >= p.trade_ts - INTERVAL 1 HOUR AND o.event_ts <= p.trade_ts
        AND o.quantity > 1000 AND (o.filled_quantity IS NULL OR o.filled_quantity = 0) GROUP BY 1, 2, 3),
  b AS (SELECT p.trade_id, count(*) AS recent_trades FROM ut p JOIN ut q ON q.user_id = p.user_id
        AND q.trade_ts >= p.trade_ts - INTERVAL 1 HOUR AND q.trade_ts <= p.trade_ts GROUP BY 1)
SELECT a.*, recent_trades, large_unfilled > 5 AND recent_trades < 0.1 * large_unfilled AS flagged FROM a JOIN b USING (trade_id)
"""


def trade_velocity(spark: SparkSession, base: str) -> DataFrame:
    return conform(sv.trade_velocity(_user_trades(spark, base)),
                   "trade_id bigint, user_id bigint, minute_trades bigint, hour_amount double, trade_risk string, "
                   "volume_risk string, overall_risk string")


TRADE_VELOCITY_SQL = _UT + """
, m AS (SELECT p.trade_id, p.user_id,
               count(*) FILTER (WHERE q.trade_ts >= p.trade_ts - INTERVAL 1 MINUTE) AS minute_trades,
               sum(coalesce(q.amount, 0))::DOUBLE AS hour_amount
        FROM ut p JOIN ut q ON q.user_id = p.user_id AND q.trade_ts >= p.trade_ts - INTERVAL 1 HOUR AND q.trade_ts <= p.trade_ts
        GROUP BY 1, 2),
  g AS (SELECT *, CASE WHEN minute_trades > 20 THEN 'HIGH' WHEN minute_trades > 10 THEN 'MEDIUM' ELSE 'LOW' END AS trade_risk,
               CASE WHEN hour_amount > 1000000 THEN 'HIGH' WHEN hour_amount > 500000 THEN 'MEDIUM' ELSE 'LOW' END AS volume_risk FROM m)
SELECT *, CASE WHEN 'HIGH' IN (trade_risk, volume_risk) THEN 'HIGH' WHEN 'MEDIUM' IN (trade_risk, volume_risk) THEN 'MEDIUM'
               ELSE 'LOW' END AS overall_risk FROM g
"""


def trade_rule_score(spark: SparkSession, base: str) -> DataFrame:
    return conform(sv.trade_rule_score(_user_trades(spark, base)),
                   "trade_id bigint, amount decimal(37,16), score int, factors array<string>")


TRADE_RULE_SCORE_SQL = _UT + """
SELECT trade_id, amount, (CASE WHEN coalesce(amount > 100000, false) THEN 20 ELSE 0 END
                          + CASE WHEN quantity % 100 = 0 THEN 15 ELSE 0 END) AS score,
       list_filter([CASE WHEN coalesce(amount > 100000, false) THEN 'LARGE_TRADE_AMOUNT' END,
                    CASE WHEN quantity % 100 = 0 THEN 'ROUND_NUMBER_QUANTITY' END], lambda x: x IS NOT NULL) AS factors FROM ut
"""


def trade_anomaly_score(spark: SparkSession, base: str) -> DataFrame:
    return conform(sv.trade_anomaly_score(_user_trades(spark, base)),
                   "trade_id bigint, score double, anomaly_type string, confidence double")


TRADE_ANOMALY_SCORE_SQL = _UT + """
, s AS (SELECT *, (CASE WHEN coalesce(amount > 1000000, false) THEN 0.3 ELSE 0 END + CASE WHEN coalesce(amount < 1, false) THEN 0.2 ELSE 0 END
                   + CASE WHEN price IS NOT NULL THEN 0.1 ELSE 0 END
                   + CASE WHEN hour(trade_ts) < 6 OR hour(trade_ts) > 22 THEN 0.2 ELSE 0 END)::DOUBLE AS raw FROM ut)
SELECT trade_id, 100 * raw AS score,
       CASE WHEN coalesce(amount > 500000, false) THEN 'LARGE_VOLUME' WHEN hour(trade_ts) < 6 OR hour(trade_ts) > 22 THEN 'UNUSUAL_TIMING'
            ELSE 'GENERAL' END AS anomaly_type, least(1.0, raw + 0.2) AS confidence FROM s
"""


def order_risk_score(spark: SparkSession, base: str) -> DataFrame:
    opened = _orders(spark, base).where(F.col("status") == "OPEN")
    return conform(sv.order_risk_score(opened), "order_id bigint, user_id bigint, quantity decimal(18,8), score int, level string")


ORDER_RISK_SCORE_SQL = _O + """
, s AS (SELECT order_id, user_id, quantity, (CASE WHEN quantity > 10000 THEN 20 ELSE 0 END
                                              + CASE WHEN quantity % 100 = 0 THEN 15 ELSE 0 END) AS score FROM o WHERE status = 'OPEN')
SELECT *, CASE WHEN score > 50 THEN 'HIGH' WHEN score > 25 THEN 'MEDIUM' ELSE 'LOW' END AS level FROM s
"""


def behavior_score(spark: SparkSession, base: str) -> DataFrame:
    return conform(sv.behavior_score(_user_trades(spark, base), _orders(spark, base)),
                   "trade_id bigint, user_id bigint, score double, wash boolean, front boolean, layer boolean, spoof boolean")


def composite_trade_risk(spark: SparkSession, base: str, alerts_out: str | None = None) -> DataFrame:
    """Combined per-trade risk; with ``alerts_out`` MEDIUM and HIGH alerts are written as JSON messages."""
    trades = _user_trades(spark, base)
    orders = _orders(spark, base)
    out = sv.composite_trade_risk(sv.trade_rule_score(trades), sv.trade_anomaly_score(trades),
                                  sv.behavior_score(trades, orders), sv.trade_velocity(trades))
    result = conform(out, "trade_id bigint, user_id bigint, score double, level string, alert_type string, action string, "
                          "factors array<string>")
    if alerts_out:
        alerts = result.where(F.col("level").isin("HIGH", "MEDIUM"))
        (alerts.select(F.col("user_id").cast("string").alias("key"), F.to_json(F.struct(*alerts.columns)).alias("value"))
         .write.mode("overwrite").json(alerts_out))
    return result


def bars_output(spark: SparkSession) -> str:
    return job_dir(spark, "bars")


def change_events(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stream the orders table as row changes, each once, and write them also as keyed JSON messages for a change feed."""
    folder = folder or job_dir(spark, "change_events", fresh=True)
    orders = stream_table(spark, base, "market_orders")
    changes = lambda rows: mk.change_events(rows, "market_orders", "order_id", "event_ts")
    stores.run_once(orders, {f"{folder}/changes": changes, f"{folder}/db-changes": lambda rows: encode(changes(rows), "message_key")},
                    orders.columns, "event_ts", f"{folder}/seen", f"{folder}/checkpoint")
    return stores.read_batches(spark, f"{folder}/changes", changes(orders).schema)


CHANGE_EVENTS_SQL = """
SELECT order_id::VARCHAR AS message_key, CASE WHEN upper(trim(status)) = 'OPEN' THEN 'INSERT' ELSE 'UPDATE' END AS operation,
       'market_orders' AS table_name,
       {'order_id': order_id, 'symbol': symbol, 'side': side, 'order_type': order_type, 'status': status, 'quantity': quantity,
        'price': price, 'filled_quantity': filled_quantity, 'event_ts': event_ts, 'user_id': user_id} AS data, event_ts AS changed_at
FROM (SELECT DISTINCT * FROM market_orders)
"""


def order_executions(spark: SparkSession, base: str) -> DataFrame:
    return conform(mk.order_executions(_orders(spark, base), _trades(spark, base)),
                   "order_id bigint, trade_count bigint, executed_quantity decimal(28,8), avg_fill_price double, "
                   "first_fill_ts timestamp, last_fill_ts timestamp, reported_quantity decimal(18,8), difference decimal(29,8)")


ORDER_EXECUTIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trades WHERE price IS NOT NULL AND quantity > 0),
     f AS (SELECT buy_order_id AS order_id, quantity, price, trade_ts FROM t
           UNION ALL SELECT sell_order_id, quantity, price, trade_ts FROM t WHERE sell_order_id IS DISTINCT FROM buy_order_id),
     g AS (SELECT order_id, count(*) AS n, sum(quantity) AS q, sum(quantity::DOUBLE * price::DOUBLE) AS v,
                  min(trade_ts) AS a, max(trade_ts) AS b FROM f GROUP BY 1),
     o AS (SELECT order_id, coalesce(max(filled_quantity), 0) AS r FROM market_orders GROUP BY 1)
SELECT o.order_id, coalesce(n, 0) AS trade_count, coalesce(q, 0) AS executed_quantity, v / q::DOUBLE AS avg_fill_price,
       a AS first_fill_ts, b AS last_fill_ts, r AS reported_quantity, coalesce(q, 0) - r AS difference
FROM o LEFT JOIN g ON g.order_id = o.order_id
"""
