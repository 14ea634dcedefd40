"""DuckDB SQL reference implementations of bars, indicators, patterns and rules.

The ``*_sql`` modules define the expected job output as simply as possible, using whole-series windows and
recursive CTEs. Tests compare them with the Spark results. They share no definitions with the Spark code, and no
job runs them.
"""

VALID_SQL = """(low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high AND volume >= 0
    AND isfinite(high) AND isfinite(volume)) IS TRUE"""


def latest_bars_sql(raw_bars: str) -> str:
    """Return SQL that deduplicates bars, keeping the latest valid record per symbol and ts."""
    return f"""(SELECT symbol, ts, open, high, low, close, volume FROM {raw_bars} WHERE {VALID_SQL}
        QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at DESC) = 1)"""


def accepted_records_sql(raw_bars: str) -> str:
    """Return SQL that selects valid records, dropping duplicate and out-of-order arrivals per symbol."""
    return f"""(SELECT symbol, ts, open, high, low, close, volume FROM {raw_bars} WHERE {VALID_SQL}
        QUALIFY coalesce(ts > max(ts) OVER (
            PARTITION BY symbol ORDER BY received_at, ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))"""


def bucket_sql(minutes: int) -> str:
    """Return a SQL expression that floors ``ts`` to the start of its time bucket."""
    width_us = minutes * 60_000_000
    return (
        f"(ts - to_microseconds((epoch_us(ts) % {width_us} + {width_us}) % {width_us}))"
    )


def resampled_sql(bars: str, minutes: int) -> str:
    """Return SQL that resamples bars to a width of ``minutes``."""
    return f"""(SELECT symbol, bucket AS ts, arg_min(open, minute) AS open, max(high) AS high, min(low) AS low,
            arg_max(close, minute) AS close, sum(volume) AS volume, count(*) AS minute_count
        FROM (SELECT *, ts AS minute, {bucket_sql(minutes)} AS bucket FROM {bars}) GROUP BY symbol, bucket)"""


def windowed_sql(bars: str, series_key: str = "symbol") -> str:
    """Return SQL that adds the non-recursive indicators and patterns. ``b1`` to ``b3`` are the preceding bars."""
    return f"""(
    WITH shaped AS (
        SELECT *, {series_key} AS series, row_number() OVER w - 1 AS bar_no,
            count(*) OVER (PARTITION BY {series_key}) - row_number() OVER w AS bars_after,
            lead(ts) OVER w AS next_ts, lead(close) OVER w AS next_close,
            (lead(close) OVER w - close) / close AS next_return, close - lag(close) OVER w AS change,
            CASE WHEN row_number() OVER w > 1
                THEN greatest(high, lag(close) OVER w) - least(low, lag(close) OVER w) END AS true_range,
            sign((high + low + close) / 3 - lag((high + low + close) / 3) OVER w)
                * (high + low + close) * volume AS flow,
            CASE WHEN high > low THEN ((close - low) - (high - close)) / (high - low) * volume ELSE 0 END AS ad_step,
            CASE WHEN high > low THEN (close - open) / (high - low) ELSE 0 END AS bop,
            (close - open) / (high - low + 1e-9) AS bop_model,
            close >= open AS white, greatest(open, close) AS top, least(open, close) AS bottom,
            abs(close - open) AS body, high - greatest(open, close) AS above, least(open, close) - low AS below
        FROM {bars} WINDOW w AS (PARTITION BY {series_key} ORDER BY ts)
    ), averaged AS (
        SELECT *,
            CASE WHEN bar_no >= 4 THEN avg(close) OVER (w ROWS 4 PRECEDING) END AS ma5,
            CASE WHEN bar_no >= 19 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS ma20,
            CASE WHEN bar_no >= 19 THEN avg(volume) OVER (w ROWS 19 PRECEDING) END AS volume_ma20,
            stddev_pop(close) OVER (w ROWS 19 PRECEDING) AS deviation,
            sum(coalesce(sign(change), 1) * volume) OVER w AS obv, sum(ad_step) OVER w AS ad,
            sum(greatest(flow, 0)) OVER (w ROWS 13 PRECEDING) AS rising_flow,
            sum(abs(flow)) OVER (w ROWS 13 PRECEDING) AS all_flow,
            avg(body) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS usual,
            0.1 * avg(high - low) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS tiny,
            0.5 * avg(above + below) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS short,
            0.2 * avg(high - low) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS near
        FROM shaped WINDOW w AS (PARTITION BY series ORDER BY ts)
    ), beside AS (
        SELECT *, lag(b, 1) OVER w AS b1, lag(b, 2) OVER w AS b2, lag(b, 3) OVER w AS b3
        FROM (SELECT *, struct_pack(open, high, low, close, white, top, bottom, body, usual, tiny, near) AS b
            FROM averaged)
        WINDOW w AS (PARTITION BY series ORDER BY ts)
    )
    SELECT * EXCLUDE (b, b1, b2, b3),
        ma20 AS middle_band, ma20 + 2 * deviation AS upper_band, ma20 - 2 * deviation AS lower_band,
        CASE WHEN bar_no < 14 THEN NULL WHEN all_flow / 3 < 1 THEN 0 ELSE 100 * (rising_flow / all_flow) END AS mfi,
        IF(bar_no >= 2 AND white AND NOT b1.white AND close > b1.open AND open < b1.close, 100, 0) AS bullish_engulfing,
        IF(bar_no >= 2 AND b1.white AND NOT white AND open > b1.close AND close < b1.open, -100, 0)
            AS bearish_engulfing,
        bullish_engulfing + bearish_engulfing AS engulfing,
        bar_no >= 11 AND body < usual AND below > body AND above < tiny AS hangs,
        bar_no >= 11 AND body < usual AND above > body AND below < tiny AS points_up,
        IF(hangs AND bottom <= b1.low + b1.near, 100, 0) AS hammer,
        IF(hangs AND bottom >= b1.high - b1.near, -100, 0) AS hanging_man,
        IF(points_up AND top < b1.bottom, 100, 0) AS inverted_hammer,
        IF(points_up AND bottom > b1.top, -100, 0) AS shooting_star,
        IF(bar_no >= 10 AND body <= tiny AND above < tiny AND below > tiny, 100, 0) AS dragonfly_doji,
        IF(bar_no >= 10 AND body <= tiny AND below < tiny AND above > tiny, 100, 0) AS gravestone_doji,
        IF(bar_no >= 10 AND body > usual AND above < short AND below < short, IF(white, 100, -100), 0) AS long_line,
        IF(bar_no >= 11 AND b1.body > b1.usual AND white AND NOT b1.white AND body > usual AND open < b1.low
            AND b1.close + 0.5 * b1.body < close AND close < b1.open, 100, 0) AS piercing_line,
        IF(bar_no >= 11 AND b1.body > b1.usual AND b1.white AND NOT white AND open > b1.high
            AND b1.open < close AND close < b1.close - 0.5 * b1.body, -100, 0) AS dark_cloud_cover,
        bar_no >= 12 AND b2.body > b2.usual AND body > usual AND white != b2.white AS turns,
        turns AND NOT white AND b1.bottom > b2.top AND close < b2.close - 0.3 * b2.body AS turns_down,
        IF(turns AND white AND b1.body <= b1.usual AND b1.top < b2.bottom
            AND close > b2.close + 0.3 * b2.body, 100, 0) AS morning_star,
        IF(turns_down AND b1.body <= b1.usual, -100, 0) AS evening_star,
        IF(turns_down AND b1.body <= b1.tiny, -100, 0) AS evening_doji_star,
        CASE WHEN bar_no < 8 OR white IN (b1.white, b2.white, b3.white)
                OR b1.open NOT BETWEEN b2.bottom - b2.near AND b2.top + b2.near
                OR b2.open NOT BETWEEN b3.bottom - b3.near AND b3.top + b3.near THEN 0
            WHEN NOT white AND b1.close > b2.close AND b2.close > b3.close
                AND open > b1.close AND close < b3.open THEN 100
            WHEN white AND b1.close < b2.close AND b2.close < b3.close
                AND open < b1.close AND close > b3.open THEN -100
            ELSE 0 END AS three_line_strike
    FROM beside)"""


def enriched_bars_sql(bars: str, series_key: str = "symbol") -> str:
    """Return SQL that adds every indicator, pattern, rule and strategy. Each rule family is a list of five flags."""
    return f"""(
    WITH RECURSIVE windowed AS MATERIALIZED {windowed_sql(bars, series_key)},
    inputs AS MATERIALIZED (
        SELECT series, bar_no, close, ad, true_range, greatest(change, 0) AS gain, greatest(-change, 0) AS loss
        FROM windowed
    ), smoothed (series, bar_no, gains, losses, ranges, fast, slow, signal_line, ad_fast, ad_slow) AS (
        SELECT series, bar_no, 0e0, 0e0, 0e0, close, close, 0e0, ad, ad FROM inputs WHERE bar_no = 0
        UNION ALL
        SELECT i.series, i.bar_no,
            gains + (gain - gains) / least(i.bar_no, 14),
            losses + (loss - losses) / least(i.bar_no, 14),
            ranges + (true_range - ranges) / least(i.bar_no, 14),
            fast + (close - fast) * IF(i.bar_no > 25, 2 / 13, 1 / greatest(i.bar_no - 13, 1)) AS new_fast,
            slow + (close - slow) * IF(i.bar_no > 25, 2 / 27, 1 / (i.bar_no + 1)) AS new_slow,
            signal_line + (new_fast - new_slow - signal_line)
                * IF(i.bar_no > 33, 2 / 10, 1 / greatest(i.bar_no - 24, 1)),
            ad_fast + (ad - ad_fast) / 2,
            ad_slow + (ad - ad_slow) * 2 / 11
        FROM smoothed s JOIN inputs i ON i.series = s.series AND i.bar_no = s.bar_no + 1
    ), indicators AS (
        SELECT *,
            CASE WHEN bar_no >= 14 THEN IF(gains + losses = 0, 0, 100 * (gains / (gains + losses))) END AS rsi,
            CASE WHEN bar_no >= 14 THEN ranges END AS atr,
            CASE WHEN bar_no >= 33
                THEN avg(ranges) OVER (PARTITION BY series ORDER BY ts ROWS 19 PRECEDING) END AS mean_atr,
            CASE WHEN bar_no >= 33 THEN fast - slow END AS macd,
            CASE WHEN bar_no >= 33 THEN signal_line END AS macd_signal,
            macd - macd_signal AS macd_hist,
            CASE WHEN bar_no >= 9 THEN ad_fast - ad_slow END AS adosc
        FROM windowed JOIN smoothed USING (series, bar_no)
    ), conditions AS (
        SELECT *,
            change != 0 AND rsi > lag(rsi) OVER w AS rsi_rose,
            lag(change) OVER w != 0 AND lag(rsi) OVER w > lag(rsi, 2) OVER w AS rsi_rose_before,
            lag(macd_hist) OVER w > 0 AS was_above_signal,
            lag(close < lower_band) OVER w AS was_below_band
        FROM indicators WINDOW w AS (PARTITION BY series ORDER BY ts)
    )
    SELECT *,
        [(rsi_rose AND change < 0 AND hammer = 100) IS TRUE,
         (macd_hist < 0 AND was_above_signal AND shooting_star = -100) IS TRUE,
         (was_below_band AND close > lower_band AND rsi > 50 AND engulfing = 100) IS TRUE,
         (atr > 1.3 * mean_atr AND volume > 1.5 * volume_ma20 AND rsi < 30) IS TRUE,
         (rsi > 70 AND macd_hist < 0 AND engulfing = -100) IS TRUE] AS strict,
        [(rsi_rose AND rsi_rose_before AND hammer = 100) IS TRUE,
         (macd_hist < 0 AND shooting_star = -100) IS TRUE,
         (close < 1.01 * lower_band AND rsi > 45 AND engulfing = 100) IS TRUE,
         (atr > 1.1 * mean_atr AND volume > 1.2 * volume_ma20 AND rsi < 35) IS TRUE,
         (rsi > 65 AND macd_hist < 0 AND engulfing = -100) IS TRUE] AS relaxed,
        IF(relaxed[3] OR relaxed[4], 1, 0) AS signal_34,
        CASE WHEN relaxed[3] THEN 'Strategy 3' WHEN relaxed[4] THEN 'Strategy 4' ELSE '' END AS trigger_34,
        IF(macd_hist > 0 AND engulfing = 100, 1, 0) AS signal_25,
        CASE WHEN signal_25 = 0 THEN ''
            WHEN rsi > 65 THEN 'Strategy 2 + Strategy 5' ELSE 'Strategy 2' END AS trigger_25,
        IF(relaxed[2] OR relaxed[4], -1, 0) AS signal_24
    FROM conditions)"""


def strategy_entries_sql(enriched_bars: str) -> str:
    """Return SQL for one signal log entry per bar and strategy. ``signal`` is 0 if the strategy did not fire."""
    return f"""(SELECT *, close AS price, IF(strategy = '2+4', 'bearish', 'bullish') AS signal_type FROM (
        SELECT symbol, ts, close, next_return, bars_after, unnest(['3+4', '2+5', '2+4']) AS strategy,
            unnest([signal_34, signal_25, signal_24]) AS signal, unnest([trigger_34, trigger_25, '']) AS trigger_text
        FROM {enriched_bars}))"""


def scores_sql(signal_condition: str, hit_condition: str) -> str:
    """Return the SQL aggregate expressions for a scorecard, excluding each series' last bar."""
    signal_filter = f"next_return IS NOT NULL AND ({signal_condition})"
    return f"""count(*) FILTER ({signal_filter}) AS signal_count, count(*) FILTER ({signal_filter} AND ({hit_condition})) AS hits,
        hits / nullif(signal_count, 0) AS accuracy"""


def local_time_sql(ts: str) -> str:
    """Return a SQL expression that formats a timestamp in Singapore local time."""
    return f"strftime(timezone('Asia/Singapore', {ts}), '%Y-%m-%d %H:%M:%S')"


MINUTES_SQL = latest_bars_sql("minute_bars")
FIVE_MINUTES_SQL = resampled_sql(MINUTES_SQL, 5)
LIVE_SQL = latest_bars_sql("live_bars")
