"""Reference SQL (DuckDB dialect) for the batch jobs, used by the test suite.

Each constant states in plain SQL what one job returns, over views named
after the input tables (messages, trades, vendor_bars, watchlist).  The tests
run the SQL with DuckDB on small tables and compare it with the Spark job.
They are an independent statement of the semantics, not how the jobs run.
"""

# Parsed ticks and bars of the default topic, one row per message.  A payload
# is usable JSON only if it is one object without a bare NaN/Infinity token.
_MESSAGES_CTE = r"""
msg AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS arrived_at, decode(value) AS raw
  FROM messages WHERE topic = 'stock_prices'
),
parsable AS (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS v FROM msg),
chk AS (
  SELECT "partition", "offset", arrived_at, raw,
         coalesce(json_type(v) = 'OBJECT' AND NOT regexp_matches(raw, '[:\[,]\s*-?(NaN|Infinity)'), false) AS ok
  FROM parsable
),
good AS (SELECT *, CASE WHEN ok THEN raw END AS j FROM chk),
fld AS (
  SELECT "partition", "offset", arrived_at, raw, ok,
         json_extract_string(j, '$.symbol') AS symbol,
         json_extract_string(j, '$.timestamp') AS t_txt,
         trim(json_extract_string(j, '$.open')) AS o_txt,
         trim(json_extract_string(j, '$.high')) AS h_txt,
         trim(json_extract_string(j, '$.low')) AS l_txt,
         trim(json_extract_string(j, '$.close')) AS c_txt,
         trim(json_extract_string(j, '$.volume')) AS v_txt
  FROM good
),
bars AS (
  SELECT "partition", "offset", arrived_at, raw, ok, symbol,
         CASE WHEN regexp_full_match(t_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(replace(t_txt, 'T', ' ') AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_full_match(o_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(o_txt AS DOUBLE) END AS open,
         CASE WHEN regexp_full_match(h_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(h_txt AS DOUBLE) END AS high,
         CASE WHEN regexp_full_match(l_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(l_txt AS DOUBLE) END AS low,
         CASE WHEN regexp_full_match(c_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(c_txt AS DOUBLE) END AS close,
         CASE WHEN regexp_full_match(v_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trunc(TRY_CAST(v_txt AS DOUBLE)) AS BIGINT) END AS volume
  FROM fld
),
ticks AS (SELECT "partition", "offset", arrived_at, symbol, ts, close FROM bars)
"""

PARSE_TICKS_SQL = "WITH " + _MESSAGES_CTE + "SELECT * FROM ticks"

PARSE_BARS_SQL = ("WITH " + _MESSAGES_CTE +
                  "SELECT \"partition\", \"offset\", arrived_at, symbol, ts, open, high, low, close, volume FROM bars")

TOPIC_REPLAY_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value
FROM messages WHERE topic = 'stock_prices'
"""

MESSAGE_QUARANTINE_SQL = "WITH " + _MESSAGES_CTE + """,
q AS (
  SELECT "partition", "offset", arrived_at, raw,
         CASE WHEN raw IS NULL THEN 'no_value' WHEN NOT ok THEN 'bad_json'
              WHEN symbol IS NULL THEN 'no_symbol' WHEN ts IS NULL THEN 'bad_timestamp'
              WHEN close IS NULL THEN 'bad_close' END AS reason
  FROM bars
)
SELECT "partition", "offset", arrived_at, reason, raw FROM q WHERE reason IS NOT NULL
"""

MESSAGE_QUALITY_DAILY_SQL = "WITH " + _MESSAGES_CTE + """,
q AS (
  SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day,
         CASE WHEN raw IS NULL THEN 'no_value' WHEN NOT ok THEN 'bad_json'
              WHEN symbol IS NULL THEN 'no_symbol' WHEN ts IS NULL THEN 'bad_timestamp'
              WHEN close IS NULL THEN 'bad_close' ELSE 'ok' END AS outcome
  FROM bars
)
SELECT day, outcome, count(*) AS messages FROM q GROUP BY 1, 2
"""

WINDOW_AVG_CLOSE_SQL = "WITH " + _MESSAGES_CTE + """
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end,
       avg(close) AS moving_avg_close
FROM ticks WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

SLIDING_WINDOW_AVG_SQL = "WITH " + _MESSAGES_CTE + """,
w AS (
  SELECT symbol, close, time_bucket(INTERVAL 1 MINUTE, ts) - k * INTERVAL 1 MINUTE AS window_start
  FROM ticks, range(0, 5) r(k) WHERE ts IS NOT NULL
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, avg(close) AS avg_close
FROM w GROUP BY 1, 2
"""

ROLLING_AVG_LAST_N_SQL = "WITH " + _MESSAGES_CTE + """
SELECT "partition", "offset", symbol,
       avg(close) OVER (PARTITION BY symbol ORDER BY arrived_at, "partition", "offset"
                        ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_avg_close
FROM ticks WHERE symbol IS NOT NULL
"""

_SERIES_MULTI = """
series AS (
  SELECT "partition", "offset", arrived_at, symbol, ts, close,
         row_number() OVER w - 1 AS position,
         strftime(ts, '%H:%M:%S') AS time_label,
         close - lag(close) OVER w AS price_change
  FROM ticks WHERE symbol IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY arrived_at, "partition", "offset")
)
"""

LIVE_SERIES_MULTI_SQL = "WITH " + _MESSAGES_CTE + "," + _SERIES_MULTI + """
SELECT "partition", "offset", arrived_at, symbol, ts, close, position, time_label, price_change,
       CASE WHEN price_change > 0 THEN 'green' WHEN price_change <= 0 THEN 'red' END AS color,
       CASE WHEN price_change IS NOT NULL THEN '$' || printf('%+.2f', price_change) END AS change_label
FROM series
"""

LIVE_SERIES_SINGLE_SQL = "WITH " + _MESSAGES_CTE + """,
s AS (
  SELECT "partition", "offset", arrived_at, ts, close,
         row_number() OVER w - 1 AS position,
         strftime(ts, '%H:%M:%S') AS time_label,
         close - lag(close) OVER w AS price_change
  FROM ticks
  WINDOW w AS (ORDER BY arrived_at, "partition", "offset")
),
lbl AS (
  SELECT symbol AS series_label FROM ticks WHERE symbol IS NOT NULL
  ORDER BY arrived_at, "partition", "offset" LIMIT 1
)
SELECT "partition", "offset", arrived_at, ts, close, position, time_label, price_change,
       CASE WHEN price_change > 0 THEN 'green' WHEN price_change <= 0 THEN 'red' END AS color,
       CASE WHEN price_change IS NOT NULL THEN '$' || printf('%+.2f', price_change) END AS change_label,
       (SELECT series_label FROM lbl) AS series_label
FROM s
"""

LIVE_BOARD_MULTI_SQL = "WITH " + _MESSAGES_CTE + """,
per AS (
  SELECT symbol, min(arrived_at) AS first_arrived_at,
         arg_min(struct_pack(a := arrived_at, p := "partition", o := "offset"),
                 struct_pack(a := arrived_at, p := "partition", o := "offset")) AS first_key,
         last(close ORDER BY arrived_at, "partition", "offset") AS current_price
  FROM ticks WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT symbol, first_arrived_at,
       row_number() OVER (ORDER BY first_key.a, first_key.p, first_key.o) AS symbol_rank,
       current_price,
       CASE WHEN current_price IS NOT NULL
            THEN 'Real-Time Prices: ' || symbol || ' ($' || printf('%.2f', current_price) || ')' END AS title
FROM per
"""

LATE_TICKS_SQL = "WITH " + _MESSAGES_CTE + """,
m AS (
  SELECT "partition", "offset", symbol, ts,
         max(ts) OVER (PARTITION BY symbol ORDER BY arrived_at, "partition", "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
)
SELECT "partition", "offset", symbol, ts, max_prior_ts,
       CAST(epoch(max_prior_ts) - epoch(ts) AS BIGINT) AS lateness_seconds
FROM m WHERE ts < max_prior_ts
"""

PRICE_MOVE_ALERTS_SQL = "WITH " + _MESSAGES_CTE + "," + _SERIES_MULTI + """
SELECT "partition", "offset", symbol, ts, close, price_change / (close - price_change) AS move,
       CASE WHEN price_change / (close - price_change) > 0 THEN 'up' ELSE 'down' END AS direction
FROM series
WHERE price_change IS NOT NULL AND close - price_change > 0
  AND abs(price_change / (close - price_change)) >= 0.02
"""

_TRADES_CTE = """
t AS (SELECT DISTINCT trade_id, symbol, ts, price, size, venue FROM trades)
"""

TRADES_DEDUP_SQL = "WITH " + _TRADES_CTE + "SELECT * FROM t"

_MINUTE_BARS = """
mb AS (
  SELECT symbol, time_bucket(INTERVAL 1 MINUTE, ts) AS bar_ts,
         arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (ts, trade_id)) AS close, CAST(sum(size) AS BIGINT) AS volume,
         count(*) AS trades
  FROM t WHERE price IS NOT NULL GROUP BY 1, 2
)
"""

MINUTE_BARS_FROM_TRADES_SQL = "WITH " + _TRADES_CTE + "," + _MINUTE_BARS + "SELECT * FROM mb"

DAILY_OHLCV_SQL = "WITH " + _TRADES_CTE + """
SELECT symbol, CAST(ts AS DATE) AS day,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close, CAST(sum(size) AS BIGINT) AS volume, count(*) AS trades
FROM t WHERE price IS NOT NULL GROUP BY 1, 2
"""

VWAP_WINDOW_SQL = "WITH " + _TRADES_CTE + """
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end,
       CASE WHEN sum(size) <> 0 THEN sum(price * size) / sum(size) END AS vwap,
       CAST(sum(size) AS BIGINT) AS volume, count(*) AS trades
FROM t WHERE price IS NOT NULL AND size IS NOT NULL GROUP BY 1, 2, 3
"""

VENUE_SHARE_SQL = "WITH " + _TRADES_CTE + """,
v AS (
  SELECT symbol, CAST(ts AS DATE) AS day, venue, CAST(sum(size) AS BIGINT) AS volume
  FROM t WHERE size IS NOT NULL GROUP BY 1, 2, 3
)
SELECT symbol, day, venue, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY symbol, day) <> 0
            THEN volume / sum(volume) OVER (PARTITION BY symbol, day) END AS share
FROM v
"""

VOLUME_PROFILE_SQL = "WITH " + _TRADES_CTE + """
SELECT symbol, CAST(ts AS DATE) AS day,
       floor(CAST(round(price * 10000) AS BIGINT) / 1000) * 10 / 100.0 AS band_low,
       CAST(sum(size) AS BIGINT) AS volume, count(*) AS trades
FROM t WHERE price IS NOT NULL AND size IS NOT NULL GROUP BY 1, 2, 3
"""

SESSION_OPEN_CLOSE_SQL = "WITH " + _TRADES_CTE + """
SELECT symbol, CAST(ts AS DATE) AS day,
       min(ts) AS open_ts, arg_min(price, (ts, trade_id)) AS open_price,
       max(ts) AS close_ts, arg_max(price, (ts, trade_id)) AS close_price
FROM t
WHERE price IS NOT NULL AND CAST(ts AS TIME) >= TIME '09:30:00' AND CAST(ts AS TIME) < TIME '16:00:00'
GROUP BY 1, 2
"""

SESSION_VWAP_RUNNING_SQL = "WITH " + _TRADES_CTE + """,
r AS (
  SELECT trade_id, symbol, ts,
         sum(size) OVER w AS cum_volume, sum(price * size) OVER w AS cum_pv
  FROM t
  WHERE price IS NOT NULL AND size IS NOT NULL
    AND CAST(ts AS TIME) >= TIME '09:30:00' AND CAST(ts AS TIME) < TIME '16:00:00'
  WINDOW w AS (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts, trade_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT trade_id, symbol, ts, CAST(cum_volume AS BIGINT) AS cum_volume,
       CASE WHEN cum_volume <> 0 THEN cum_pv / cum_volume END AS running_vwap
FROM r
"""

_NUM = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

_RECORDS_CTE = f"""
raw_rows AS (SELECT DISTINCT * FROM vendor_bars),
rec AS (
  SELECT row_id, fetched_at, symbol, ts,
         CASE WHEN regexp_full_match(trim(open), {_NUM}) THEN TRY_CAST(trim(open) AS DOUBLE) END AS open,
         CASE WHEN regexp_full_match(trim(high), {_NUM}) THEN TRY_CAST(trim(high) AS DOUBLE) END AS high,
         CASE WHEN regexp_full_match(trim(low), {_NUM}) THEN TRY_CAST(trim(low) AS DOUBLE) END AS low,
         CASE WHEN regexp_full_match(trim(close), {_NUM}) THEN TRY_CAST(trim(close) AS DOUBLE) END AS close,
         CASE WHEN regexp_full_match(trim(volume), {_NUM})
              THEN CAST(trunc(TRY_CAST(trim(volume) AS DOUBLE)) AS BIGINT) END AS volume
  FROM raw_rows
),
qr AS (
  SELECT *, CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'bad_price'
                 WHEN high < low THEN 'high_below_low'
                 WHEN open < low OR open > high OR close < low OR close > high THEN 'out_of_range'
                 WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END AS reason
  FROM rec
),
cur AS (
  SELECT symbol, ts, arg_max(open, row_id) AS open, arg_max(high, row_id) AS high,
         arg_max(low, row_id) AS low, arg_max(close, row_id) AS close,
         arg_max(volume, row_id) AS volume, max(row_id) AS source_row_id
  FROM qr WHERE reason IS NULL GROUP BY 1, 2
)
"""

BAR_RECORDS_SQL = "WITH " + _RECORDS_CTE + "SELECT * FROM rec"

VENDOR_BAR_QUARANTINE_SQL = "WITH " + _RECORDS_CTE + \
    "SELECT row_id, symbol, ts, reason FROM qr WHERE reason IS NOT NULL"

VENDOR_BARS_CURATE_SQL = "WITH " + _RECORDS_CTE + "SELECT * FROM cur"

LATEST_SESSION_BARS_SQL = "WITH " + _RECORDS_CTE + """
SELECT row_id, fetched_at, symbol, ts, open, high, low, close, volume
FROM (SELECT *, max(CAST(ts AS DATE)) OVER (PARTITION BY symbol) AS last_day FROM rec)
WHERE CAST(ts AS DATE) = last_day
"""

WATCHLIST_MISSING_SQL = """
SELECT DISTINCT symbol FROM watchlist
WHERE symbol NOT IN (SELECT symbol FROM vendor_bars)
"""

DAILY_BARS_FROM_VENDOR_SQL = "WITH " + _RECORDS_CTE + """
SELECT symbol, CAST(ts AS DATE) AS day, arg_min(open, ts) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, ts) AS close, CAST(sum(volume) AS BIGINT) AS volume,
       count(*) AS bars
FROM cur GROUP BY 1, 2
"""

_SESSION_SPANS = """
sess AS (
  SELECT * FROM cur WHERE CAST(ts AS TIME) >= TIME '09:30:00' AND CAST(ts AS TIME) < TIME '16:00:00'
),
spans AS (SELECT symbol, CAST(ts AS DATE) AS day, min(ts) AS f, max(ts) AS l FROM sess GROUP BY 1, 2),
mins AS (SELECT symbol, day, unnest(generate_series(f, l, INTERVAL 1 MINUTE)) AS ts FROM spans)
"""

MISSING_MINUTES_SQL = "WITH " + _RECORDS_CTE + "," + _SESSION_SPANS + """
SELECT m.symbol, m.ts AS minute_ts FROM mins m
ANTI JOIN sess s ON s.symbol = m.symbol AND s.ts = m.ts
"""

GAP_FILL_MINUTE_BARS_SQL = "WITH " + _RECORDS_CTE + "," + _SESSION_SPANS + """,
j AS (
  SELECT m.symbol, m.day, m.ts, s.open, s.high, s.low, s.close, s.volume,
         last_value(s.close IGNORE NULLS) OVER (PARTITION BY m.symbol, m.day ORDER BY m.ts
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carry
  FROM mins m LEFT JOIN sess s ON s.symbol = m.symbol AND s.ts = m.ts
)
SELECT symbol, ts, coalesce(open, carry) AS open, coalesce(high, carry) AS high,
       coalesce(low, carry) AS low, coalesce(close, carry) AS close,
       CASE WHEN open IS NULL THEN 0 ELSE volume END AS volume, open IS NULL AS filled
FROM j
"""

FEED_STATUS_SQL = f"""
WITH w AS (SELECT DISTINCT symbol FROM watchlist),
newest AS (
  SELECT symbol, max(ts) AS ts, arg_max(close, (ts, row_id)) AS close
  FROM vendor_bars WHERE symbol IN (SELECT symbol FROM w) GROUP BY symbol
)
SELECT w.symbol,
       CASE WHEN n.symbol IS NULL THEN 'no_data'
            WHEN regexp_full_match(trim(n.close), {_NUM}) AND isfinite(TRY_CAST(trim(n.close) AS DOUBLE))
            THEN 'sent' ELSE 'error' END AS status
FROM w LEFT JOIN newest n ON n.symbol = w.symbol
"""

_UPSERT = """
ups AS (
  SELECT symbol, ts, open, high, low, close, volume, "partition", "offset"
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts
                                     ORDER BY arrived_at DESC, "partition" DESC, "offset" DESC) AS rn
        FROM bars WHERE symbol IS NOT NULL AND ts IS NOT NULL AND close IS NOT NULL)
  WHERE rn = 1
)
"""

BARS_FROM_MESSAGES_UPSERT_SQL = "WITH " + _MESSAGES_CTE + "," + _UPSERT + "SELECT * FROM ups"

REPEATED_POLLS_REPORT_SQL = "WITH " + _MESSAGES_CTE + """
SELECT symbol, ts, count(*) AS messages,
       count(DISTINCT struct_pack(o := open, h := high, l := low, c := close, v := volume)) AS versions,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM bars WHERE symbol IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""

FEED_VS_VENDOR_RECONCILE_SQL = "WITH " + _MESSAGES_CTE + "," + _UPSERT + "," + _RECORDS_CTE + """
SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.ts, b.ts) AS ts,
       CASE WHEN a.symbol IS NOT NULL AND b.symbol IS NOT NULL THEN 'both'
            WHEN a.symbol IS NOT NULL THEN 'feed_only' ELSE 'vendor_only' END AS status,
       a.close AS feed_close, b.close AS vendor_close, a.close - b.close AS close_diff
FROM ups a FULL OUTER JOIN cur b ON a.symbol = b.symbol AND a.ts = b.ts
"""

BAR_TRADE_RECONCILE_SQL = "WITH " + _RECORDS_CTE + "," + _TRADES_CTE + "," + _MINUTE_BARS + """
SELECT coalesce(v.symbol, m.symbol) AS symbol, coalesce(v.ts, m.bar_ts) AS ts,
       CASE WHEN v.symbol IS NOT NULL AND m.symbol IS NOT NULL THEN 'both'
            WHEN v.symbol IS NOT NULL THEN 'vendor_only' ELSE 'trades_only' END AS status,
       v.close AS vendor_close, m.close AS trades_close, v.close - m.close AS close_diff,
       v.volume AS vendor_volume, m.volume AS trades_volume, v.volume - m.volume AS volume_diff
FROM cur v FULL OUTER JOIN mb m ON v.symbol = m.symbol AND v.ts = m.bar_ts
"""

TRADES_ASOF_VENDOR_BAR_SQL = "WITH " + _RECORDS_CTE + "," + _TRADES_CTE + """
SELECT t.trade_id, t.symbol, t.ts, t.price, c.ts AS bar_ts, c.close AS bar_close,
       t.price - c.close AS price_vs_bar
FROM t ASOF LEFT JOIN cur c ON t.symbol = c.symbol AND t.ts >= c.ts
"""

FEED_LATENCY_SQL = "WITH " + _MESSAGES_CTE + """,
lat AS (
  SELECT symbol, CAST(ts AS DATE) AS day,
         (epoch_us(arrived_at) - epoch_us(timezone('America/New_York', ts + INTERVAL 1 MINUTE))) / 1e6 AS l
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
)
SELECT symbol, day, count(*) AS ticks, avg(l) AS avg_latency_s, max(l) AS max_latency_s,
       count(*) FILTER (WHERE l > 600) AS late_ticks
FROM lat GROUP BY 1, 2
"""

STALE_SYMBOLS_SQL = "WITH " + _MESSAGES_CTE + """,
d AS (
  SELECT DISTINCT symbol, CAST(ts AS DATE) AS day, ts FROM ticks
  WHERE symbol IS NOT NULL AND ts IS NOT NULL
    AND CAST(ts AS TIME) >= TIME '09:30:00' AND CAST(ts AS TIME) < TIME '16:00:00'
),
g AS (SELECT symbol, ts AS gap_start, lead(ts) OVER (PARTITION BY symbol, day ORDER BY ts) AS gap_end FROM d)
SELECT symbol, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes
FROM g WHERE gap_end IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 > 15
"""

_RETURNS = """
rets AS (
  SELECT symbol, bar_ts,
         lag(bar_ts) OVER w AS prev_bar_ts,
         CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS log_return
  FROM mb WINDOW w AS (PARTITION BY symbol, CAST(bar_ts AS DATE) ORDER BY bar_ts)
)
"""

MINUTE_RETURNS_SQL = "WITH " + _TRADES_CTE + "," + _MINUTE_BARS + "," + _RETURNS + "SELECT * FROM rets"

REALIZED_VOLATILITY_DAILY_SQL = "WITH " + _TRADES_CTE + "," + _MINUTE_BARS + "," + _RETURNS + """
SELECT symbol, CAST(bar_ts AS DATE) AS day, count(log_return) AS returns,
       CASE WHEN count(log_return) > 0 THEN sqrt(sum(log_return * log_return)) END AS realized_vol
FROM rets GROUP BY 1, 2
"""

TOP_MOVERS_DAILY_SQL = "WITH " + _TRADES_CTE + """,
d AS (
  SELECT symbol, CAST(ts AS DATE) AS day, arg_min(price, (ts, trade_id)) AS open,
         arg_max(price, (ts, trade_id)) AS close
  FROM t WHERE price IS NOT NULL GROUP BY 1, 2
),
m AS (SELECT day, symbol, 100 * (close / open - 1) AS pct_change FROM d WHERE open > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY abs(pct_change) DESC, symbol ASC) AS rank FROM m)
SELECT day, CAST(rank AS INTEGER) AS rank, symbol, pct_change FROM r WHERE rank <= 10
"""

BOLLINGER_BANDS_SQL = "WITH " + _TRADES_CTE + "," + _MINUTE_BARS + """,
b AS (
  SELECT symbol, bar_ts, count(*) OVER w AS n, avg(close) OVER w AS m, stddev_pop(close) OVER w AS sd
  FROM mb WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, bar_ts, CASE WHEN n >= 20 THEN m END AS mid,
       CASE WHEN n >= 20 THEN m + 2 * sd END AS upper, CASE WHEN n >= 20 THEN m - 2 * sd END AS lower
FROM b
"""

RETURN_ZSCORE_ANOMALIES_SQL = "WITH " + _TRADES_CTE + "," + _MINUTE_BARS + "," + _RETURNS + """,
z AS (
  SELECT symbol, bar_ts, log_return,
         count(log_return) OVER w AS n, avg(log_return) OVER w AS m, stddev_samp(log_return) OVER w AS sd
  FROM rets WHERE log_return IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, bar_ts, log_return, (log_return - m) / sd AS z
FROM z WHERE n >= 30 AND sd > 0 AND abs((log_return - m) / sd) > 4
"""

VOLUME_TREND_FIT_SQL = "WITH " + _TRADES_CTE + """,
d AS (
  SELECT symbol, CAST(ts AS DATE) AS day, sum(size) AS volume FROM t WHERE price IS NOT NULL GROUP BY 1, 2
),
x AS (SELECT day, dense_rank() OVER (ORDER BY day) - 1 AS x FROM (SELECT DISTINCT day FROM d)),
p AS (SELECT d.symbol, CAST(x.x AS DOUBLE) AS x, CAST(d.volume AS DOUBLE) AS y
      FROM d JOIN x USING (day) WHERE d.volume IS NOT NULL)
SELECT symbol, count(*) AS days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM p GROUP BY symbol HAVING count(DISTINCT x) >= 2
"""

SYMBOL_CORRELATION_SQL = "WITH " + _TRADES_CTE + "," + _MINUTE_BARS + "," + _RETURNS + """,
w AS (SELECT DISTINCT symbol FROM watchlist),
r AS (SELECT symbol, bar_ts, log_return FROM rets WHERE log_return IS NOT NULL AND symbol IN (SELECT symbol FROM w))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
       CASE WHEN var_pop(a.log_return) > 0 AND var_pop(b.log_return) > 0
            THEN corr(a.log_return, b.log_return) END AS corr
FROM r a JOIN r b ON a.bar_ts = b.bar_ts AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING count(*) >= 30
"""

APPROX_DISTINCT_SYMBOLS_DAILY_SQL = "WITH " + _MESSAGES_CTE + """
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, count(DISTINCT symbol) AS approx_symbols
FROM ticks WHERE symbol IS NOT NULL GROUP BY 1
"""

APPROX_HEAVY_SYMBOLS_SQL = "WITH " + _MESSAGES_CTE + """,
c AS (SELECT symbol, count(*) AS approx_ticks FROM ticks WHERE symbol IS NOT NULL GROUP BY 1)
SELECT symbol, approx_ticks FROM c WHERE approx_ticks >= 0.01 * (SELECT sum(approx_ticks) FROM c)
"""

RESAMPLE_BARS_SQL = "WITH " + _TRADES_CTE + "," + _MINUTE_BARS + """
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, bar_ts) AS bar_ts,
       arg_min(open, bar_ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, bar_ts) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, CAST(sum(trades) AS BIGINT) AS trades
FROM mb GROUP BY 1, 2
"""

SYMBOL_SERIES_ARRAYS_SQL = "WITH " + _MESSAGES_CTE + "," + _SERIES_MULTI + """
SELECT symbol, list(time_label ORDER BY arrived_at, "partition", "offset") AS time_labels,
       list(close ORDER BY arrived_at, "partition", "offset") AS prices
FROM series GROUP BY symbol
"""

STREAM_APPROX_ACTIVE_SYMBOLS_SQL = "WITH " + _MESSAGES_CTE + """
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(DISTINCT symbol) AS approx_symbols
FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""

# A stream's final table equals its batch counterpart over the whole input.
STREAM_WINDOW_AVG_SQL = WINDOW_AVG_CLOSE_SQL
STREAM_SLIDING_WINDOW_AVG_SQL = SLIDING_WINDOW_AVG_SQL
STREAM_FEED_LATENCY_SQL = FEED_LATENCY_SQL
STREAM_VWAP_WINDOW_SQL = VWAP_WINDOW_SQL
STREAM_MINUTE_BARS_SQL = MINUTE_BARS_FROM_TRADES_SQL
STREAM_TRADES_DEDUP_SQL = TRADES_DEDUP_SQL
STREAM_MESSAGE_QUARANTINE_SQL = MESSAGE_QUARANTINE_SQL
STREAM_BARS_UPSERT_SQL = BARS_FROM_MESSAGES_UPSERT_SQL
STREAM_VENDOR_BARS_CURATE_SQL = VENDOR_BARS_CURATE_SQL
STREAM_LATE_TICKS_SQL = LATE_TICKS_SQL

DAILY_FEED_DIGEST_SQL = "WITH " + _MESSAGES_CTE + """,
d AS (
  SELECT symbol, CAST(ts AS DATE) AS day, count(*) AS ticks, min(arrived_at) AS first_arrived_at,
         max(arrived_at) AS last_arrived_at, last(close ORDER BY arrived_at, "partition", "offset") AS last_close
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL AND close IS NOT NULL GROUP BY 1, 2
)
SELECT *, last_close - lag(last_close) OVER (PARTITION BY symbol ORDER BY day) AS change FROM d
"""

WATCHLIST_COVERAGE_DAILY_SQL = "WITH " + _MESSAGES_CTE + "," + _RECORDS_CTE + "," + _TRADES_CTE + "," + _MINUTE_BARS + """,
w AS (SELECT DISTINCT symbol FROM watchlist),
src AS (
  SELECT 'topic' AS s, symbol, time_bucket(INTERVAL 1 MINUTE, ts) AS m FROM ticks WHERE close IS NOT NULL AND ts IS NOT NULL
  UNION ALL SELECT 'vendor', symbol, ts FROM cur
  UNION ALL SELECT 'trades', symbol, bar_ts FROM mb
),
sess AS (
  SELECT DISTINCT s, symbol, m FROM src
  WHERE symbol IN (SELECT symbol FROM w) AND CAST(m AS TIME) >= TIME '09:30:00' AND CAST(m AS TIME) < TIME '16:00:00'
)
SELECT symbol, CAST(m AS DATE) AS day,
       count(*) FILTER (WHERE s = 'topic') AS topic_minutes,
       count(*) FILTER (WHERE s = 'vendor') AS vendor_minutes,
       count(*) FILTER (WHERE s = 'trades') AS trade_minutes
FROM sess GROUP BY 1, 2
"""

FEED_GAP_ALERTS_SQL = "WITH " + _MESSAGES_CTE + """,
w AS (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL),
src AS (
  SELECT symbol, time_bucket(INTERVAL 1 MINUTE, ts) AS m, 1 AS traded, 0 AS sent
  FROM trades WHERE price IS NOT NULL AND ts IS NOT NULL
  UNION ALL
  SELECT symbol, time_bucket(INTERVAL 1 MINUTE, ts), 0, 1
  FROM ticks WHERE close IS NOT NULL AND ts IS NOT NULL
),
cov AS (
  SELECT symbol, m, max(traded) AS traded, max(sent) AS sent FROM src
  WHERE symbol IN (SELECT symbol FROM w)
    AND CAST(m AS TIME) >= TIME '09:30:00' AND CAST(m AS TIME) < TIME '16:00:00'
  GROUP BY 1, 2
),
seq AS (
  SELECT symbol, CAST(m AS DATE) AS day, m, sent,
         row_number() OVER (PARTITION BY symbol, CAST(m AS DATE) ORDER BY m) AS i
  FROM cov WHERE traded = 1
),
missed AS (
  SELECT *, i - row_number() OVER (PARTITION BY symbol, day ORDER BY m) AS island
  FROM seq WHERE sent = 0
)
SELECT symbol, min(m) AS gap_start, max(m) + INTERVAL 1 MINUTE AS gap_end, day, count(*) AS missed_minutes
FROM missed GROUP BY symbol, day, island HAVING count(*) > 5
"""

PAYLOAD_FIELDS_SQL = "WITH " + _MESSAGES_CTE + """
SELECT e.key AS field,
       CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                   WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(DISTINCT ("partition", "offset")) AS messages,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM good, json_each(good.j) e GROUP BY 1, 2
"""

CONSOLIDATED_MINUTE_BARS_SQL = "WITH " + _MESSAGES_CTE + "," + _UPSERT + "," + _RECORDS_CTE + "," + _TRADES_CTE + "," + _MINUTE_BARS + """,
every_bar AS (
  SELECT symbol, ts, 'vendor' AS source, 1 AS place, open, high, low, close, volume FROM cur
  UNION ALL SELECT symbol, ts, 'feed', 2, open, high, low, close, volume FROM ups
  UNION ALL SELECT symbol, bar_ts, 'trades', 3, open, high, low, close, volume FROM mb
)
SELECT * EXCLUDE (place) FROM every_bar
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY place) = 1
"""

VENDOR_BAR_VERSIONS_SQL = "WITH " + _RECORDS_CTE + """,
v AS (
  SELECT *, (open, high, low, close, volume) IS DISTINCT FROM lag((open, high, low, close, volume)) OVER w AS opens
  FROM qr WHERE reason IS NULL WINDOW w AS (PARTITION BY symbol, ts ORDER BY row_id)
)
SELECT symbol, ts, row_number() OVER w AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       open, high, low, close, volume, row_id AS source_row_id
FROM v WHERE opens WINDOW w AS (PARTITION BY symbol, ts ORDER BY row_id)
"""

MA_CROSSOVER_BACKTEST_SQL = "WITH " + _TRADES_CTE + "," + _MINUTE_BARS + """,
b AS (SELECT symbol, bar_ts, close, CAST(round(close * 10000) AS BIGINT) AS units FROM mb WHERE close > 0),
m AS (
  SELECT symbol, bar_ts, close, lag(close) OVER w AS before,
         row_number() OVER w >= 20
         AND 4 * sum(units) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS 4 PRECEDING)
             > sum(units) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS 19 PRECEDING) AS is_long
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts)
),
s AS (SELECT *, coalesce(lag(is_long) OVER (PARTITION BY symbol ORDER BY bar_ts), false) AS held FROM m),
e AS (
  SELECT *, product(CASE WHEN held THEN close / before ELSE 1 END)
            OVER (PARTITION BY symbol ORDER BY bar_ts ROWS UNBOUNDED PRECEDING) AS equity FROM s
),
p AS (SELECT *, max(equity) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS UNBOUNDED PRECEDING) AS peak FROM e)
SELECT symbol, count(*) AS bars, count(*) FILTER (is_long AND NOT held) AS entries,
       arg_max(equity, bar_ts) AS strategy_growth, arg_max(close, bar_ts) / arg_min(close, bar_ts) AS hold_growth,
       min(equity / peak) AS worst_ratio
FROM p GROUP BY symbol
"""

WATCHLIST_INDEX_SQL = "WITH " + _TRADES_CTE + "," + _MINUTE_BARS + """,
b AS (
  SELECT symbol, CAST(bar_ts AS DATE) AS day, bar_ts, close FROM mb
  WHERE close > 0 AND symbol IN (SELECT symbol FROM watchlist)
),
members AS (
  SELECT d.symbol, d.day, arg_max(b.close, b.bar_ts) AS base
  FROM (SELECT DISTINCT symbol, day FROM b) d JOIN b ON b.symbol = d.symbol AND b.day < d.day GROUP BY 1, 2
),
grid AS (
  SELECT symbol, day, base, day + INTERVAL 570 MINUTE + k * INTERVAL 1 MINUTE AS minute_ts FROM members, range(0, 390) r(k)
),
priced AS (
  SELECT g.minute_ts, g.base, coalesce(b.close, g.base) AS price
  FROM grid g ASOF LEFT JOIN b ON g.symbol = b.symbol AND g.day = b.day AND g.minute_ts >= b.bar_ts
)
SELECT minute_ts, count(*) AS members, avg(price / base) AS index_growth,
       count(*) FILTER (price > base) AS rising, count(*) FILTER (price < base) AS falling
FROM priced GROUP BY 1
"""

# The message value is JSON text, whose layout may differ; the tests parse it back instead.
FEED_BACKFILL_BARS_SQL = "WITH " + _MESSAGES_CTE + "," + _UPSERT + "," + _RECORDS_CTE + """
SELECT symbol, ts, open, high, low, close, volume, encode(symbol) AS key
FROM cur ANTI JOIN ups USING (symbol, ts) WHERE symbol IN (SELECT symbol FROM watchlist)
"""

TOPIC_CLEAN_BARS_SQL = "WITH " + _MESSAGES_CTE + """
SELECT "partition", "offset", symbol, ts, open, high, low, close, volume, encode(symbol) AS key
FROM bars WHERE symbol IS NOT NULL AND ts IS NOT NULL AND close IS NOT NULL
"""
