"""Brute-force reference implementations of indicators, patterns, rules and trades for a single price series."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise

MINUTE_MICROS = 60_000_000
OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")
PATTERNS = {
    "Hammer": "hammer",
    "HangingMan": "hanging_man",
    "InvertedHammer": "inverted_hammer",
    "ShootingStar": "shooting_star",
    "BullishEngulfing": "bullish_engulfing",
    "BearishEngulfing": "bearish_engulfing",
    "PiercingLine": "piercing_line",
    "DarkCloudCover": "dark_cloud_cover",
    "MorningStar": "morning_star",
    "EveningStar": "evening_star",
    "EveningDojiStar": "evening_doji_star",
    "DragonflyDoji": "dragonfly_doji",
    "GravestoneDoji": "gravestone_doji",
    "LongLine": "long_line",
    "ThreeLineStrike": "three_line_strike",
}
# Sentinel for a value that is not available yet. It compares false and corresponds to null in the job output.
UNSET = math.nan


class Row(dict):
    """A dict with attribute access. Missing fields return ``UNSET``."""

    def __init__(self, fields=(), /, **kwargs):
        super().__init__(fields, **kwargs)
        self.__dict__ = self

    def __missing__(self, name):
        return UNSET

    __getattr__ = __missing__


def sign(value):
    return (value > 0) - (value < 0)


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[name] for name in keys)
        ].append(row)
    return groups


def is_valid(row):
    if any(row[name] is None or not math.isfinite(row[name]) for name in OHLCV_COLUMNS):
        return False
    body = sorted([row["open"], row["close"]])
    return 0 < row["low"] <= body[0] and body[1] <= row["high"] and row["volume"] >= 0


def clean(raw_bars):
    sorted_bars = sorted(filter(is_valid, raw_bars), key=lambda row: row["received_at"])
    return list({(row["symbol"], row["ts"]): row for row in sorted_bars}.values())


def accept(raw_bars):
    watermarks = defaultdict(lambda: -math.inf)
    accepted = []
    for row in sorted(
        filter(is_valid, raw_bars), key=lambda row: (row["received_at"], row["ts"])
    ):
        if row["ts"] > watermarks[row["symbol"]]:
            watermarks[row["symbol"]] = row["ts"]
            accepted.append(row)
    return accepted


def resample(bars, minutes):
    buckets = defaultdict(list)
    for bar in sorted(bars, key=lambda bar: bar["ts"]):
        buckets[
            bar["symbol"], bar["ts"] - bar["ts"] % (minutes * MINUTE_MICROS)
        ].append(bar)
    return [
        {
            "symbol": symbol,
            "ts": start,
            "open": bucket_bars[0]["open"],
            "high": max(bar["high"] for bar in bucket_bars),
            "low": min(bar["low"] for bar in bucket_bars),
            "close": bucket_bars[-1]["close"],
            "volume": sum(bar["volume"] for bar in bucket_bars),
            "minute_count": len(bucket_bars),
            "width_minutes": minutes,
        }
        for (symbol, start), bucket_bars in buckets.items()
    ]


def compute_indicators_by_symbol(bars):
    return {
        symbol: measure(rows) for symbol, rows in group_rows(bars, "symbol").items()
    }


def measure(rows):
    bars = [Row(row) for row in sorted(rows, key=lambda row: row["ts"])]
    for bar_no, bar in enumerate(bars):
        recent = bars[max(0, bar_no - 25) : bar_no + 1][::-1] + [Row()] * max(
            0, 25 - bar_no
        )
        bar.bar_no, bar.bars_after = bar_no, len(bars) - 1 - bar_no
        for add_fields in (
            _add_price_indicators,
            _add_volume_indicators,
            _add_candlestick_patterns,
            _rules,
        ):
            add_fields(bar, recent)
    for bar, next_bar in pairwise(bars):
        bar.next_ts, bar.next_close = next_bar.ts, next_bar.close
        bar.next_return = (next_bar.close - bar.close) / bar.close
        bar.target_24, bar.target_25 = next_bar.signal_24, next_bar.signal_25
    return bars


def _mean(bars, name):
    values = [bar[name] for bar in bars]
    return values[0] if len(set(values)) == 1 else sum(values) / len(values)


def _update_ema(recent, name, source, seed_bar_no, period, alpha):
    bar, previous = recent[:2]
    if bar.bar_no == seed_bar_no:
        bar[name] = _mean(recent[:period], source)
    else:
        bar[name] = previous[name] + alpha * (bar[source] - previous[name])


def _add_price_indicators(bar, recent):
    previous = recent[1]
    bar.ma5, bar.ma20 = _mean(recent[:5], "close"), _mean(recent[:20], "close")
    stddev = math.sqrt(sum((other.close - bar.ma20) ** 2 for other in recent[:20]) / 20)
    bar.middle_band, bar.upper_band, bar.lower_band = (
        bar.ma20,
        bar.ma20 + 2 * stddev,
        bar.ma20 - 2 * stddev,
    )
    if bar.bar_no:
        bar.gain, bar.loss = max(bar.close - previous.close, 0), max(
            previous.close - bar.close, 0
        )
        bar.true_range = max(
            bar.high - bar.low,
            abs(bar.high - previous.close),
            abs(bar.low - previous.close),
        )
    for name, source in (("gains", "gain"), ("losses", "loss"), ("atr", "true_range")):
        _update_ema(recent, name, source, 14, 14, 1 / 14)
    if bar.bar_no > 14 and bar.close == previous.close:
        bar.rsi = previous.rsi
    else:
        bar.rsi = (
            100 * (bar.gains / (bar.gains + bar.losses))
            if bar.gains + bar.losses
            else 0.0
        )
    bar.mean_atr = _mean(recent[:20], "atr")
    _update_ema(recent, "fast", "close", 25, 12, 2 / 13)
    _update_ema(recent, "slow", "close", 25, 26, 2 / 27)
    bar.line = bar.fast - bar.slow
    _update_ema(recent, "macd_signal", "line", 33, 9, 2 / 10)
    if bar.bar_no >= 33:
        bar.macd, bar.macd_hist = bar.line, bar.line - bar.macd_signal


def _add_volume_indicators(bar, recent):
    previous = recent[1]
    price_range = bar.high - bar.low
    bar.volume_ma20 = _mean(recent[:20], "volume")
    bar.obv = (
        previous.obv + sign(bar.close - previous.close) * bar.volume
        if bar.bar_no
        else bar.volume
    )
    bar.ad_step = (
        ((bar.close - bar.low) - (bar.high - bar.close)) / price_range * bar.volume
        if price_range
        else 0.0
    )
    bar.ad = previous.get("ad", 0.0) + bar.ad_step
    _update_ema(recent, "ad_fast", "ad", 0, 1, 1 / 2)
    _update_ema(recent, "ad_slow", "ad", 0, 1, 2 / 11)
    if bar.bar_no >= 9:
        bar.adosc = bar.ad_fast - bar.ad_slow
    bar.typical = (bar.high + bar.low + bar.close) / 3
    bar.flow = (
        sign(bar.typical - previous.typical)
        * (bar.high + bar.low + bar.close)
        * bar.volume
    )
    if bar.bar_no >= 14:
        inflow = sum(max(other.flow, 0) for other in recent[:14])
        total = sum(abs(other.flow) for other in recent[:14])
        bar.mfi = 100 * (inflow / total) if total / 3 >= 1 else 0.0
    bar.bop = (bar.close - bar.open) / price_range if price_range else 0.0
    bar.bop_model = (bar.close - bar.open) / (price_range + 1e-9)


def _add_candlestick_patterns(bar, recent):
    lag1, lag2, lag3 = recent[1:4]
    bar.white, bar.black = bar.close >= bar.open, bar.close < bar.open
    bar.top, bar.bottom = max(bar.open, bar.close), min(bar.open, bar.close)
    bar.body, upper, lower = (
        bar.top - bar.bottom,
        bar.high - bar.top,
        bar.bottom - bar.low,
    )
    bar.span, bar.shadows = bar.high - bar.low, upper + lower
    bar.usual, bar.tiny = _mean(recent[1:11], "body"), 0.1 * _mean(recent[1:11], "span")
    bar.near, mean_shadow = (
        0.2 * _mean(recent[1:6], "span"),
        _mean(recent[1:11], "shadows") / 2,
    )
    bar.update(dict.fromkeys(PATTERNS.values(), 0))

    def mark_pattern(name, code, lookback, *conditions):
        if bar.bar_no >= lookback and all(conditions):
            bar[name] = code

    mark_pattern(
        "bullish_engulfing",
        100,
        2,
        bar.white,
        lag1.black,
        bar.close > lag1.open,
        bar.open < lag1.close,
    )
    mark_pattern(
        "bearish_engulfing",
        -100,
        2,
        bar.black,
        lag1.white,
        bar.open > lag1.close,
        bar.close < lag1.open,
    )
    bar.engulfing = bar.bullish_engulfing + bar.bearish_engulfing
    if bar.body < bar.usual:
        mark_pattern(
            "hammer",
            100,
            11,
            lower > bar.body,
            upper < bar.tiny,
            bar.bottom <= lag1.low + lag1.near,
        )
        mark_pattern(
            "hanging_man",
            -100,
            11,
            lower > bar.body,
            upper < bar.tiny,
            bar.bottom >= lag1.high - lag1.near,
        )
        mark_pattern(
            "inverted_hammer",
            100,
            11,
            upper > bar.body,
            lower < bar.tiny,
            bar.top < lag1.bottom,
        )
        mark_pattern(
            "shooting_star",
            -100,
            11,
            upper > bar.body,
            lower < bar.tiny,
            bar.bottom > lag1.top,
        )
    mark_pattern(
        "dragonfly_doji", 100, 10, bar.body <= bar.tiny, upper < bar.tiny < lower
    )
    mark_pattern(
        "gravestone_doji", 100, 10, bar.body <= bar.tiny, lower < bar.tiny < upper
    )
    mark_pattern(
        "long_line",
        100 if bar.white else -100,
        10,
        bar.body > bar.usual,
        upper < mean_shadow,
        lower < mean_shadow,
    )
    if lag1.body > lag1.usual:
        pierces = lag1.close + 0.5 * lag1.body < bar.close < lag1.open
        covers = lag1.open < bar.close < lag1.close - 0.5 * lag1.body
        mark_pattern(
            "piercing_line",
            100,
            11,
            bar.white,
            lag1.black,
            bar.body > bar.usual,
            bar.open < lag1.low,
            pierces,
        )
        mark_pattern(
            "dark_cloud_cover",
            -100,
            11,
            bar.black,
            lag1.white,
            bar.open > lag1.high,
            covers,
        )
    if lag2.body > lag2.usual and bar.body > bar.usual:
        morning = (
            bar.white,
            lag2.black,
            lag1.top < lag2.bottom,
            bar.close > lag2.close + 0.3 * lag2.body,
        )
        evening = (
            bar.black,
            lag2.white,
            lag1.bottom > lag2.top,
            bar.close < lag2.close - 0.3 * lag2.body,
        )
        mark_pattern("morning_star", 100, 12, lag1.body <= lag1.usual, *morning)
        mark_pattern("evening_star", -100, 12, lag1.body <= lag1.usual, *evening)
        mark_pattern("evening_doji_star", -100, 12, lag1.body <= lag1.tiny, *evening)
    if all(
        prev.bottom - prev.near <= curr.open <= prev.top + prev.near
        for curr, prev in ((lag1, lag2), (lag2, lag3))
    ):
        bullish = (
            lag1.white,
            lag2.white,
            lag3.white,
            bar.open > lag1.close > lag2.close > lag3.close,
        )
        bearish = (
            lag1.black,
            lag2.black,
            lag3.black,
            bar.open < lag1.close < lag2.close < lag3.close,
        )
        mark_pattern(
            "three_line_strike", 100, 8, bar.black, bar.close < lag3.open, *bullish
        )
        mark_pattern(
            "three_line_strike", -100, 8, bar.white, bar.close > lag3.open, *bearish
        )


def is_volatility_spike(bar, atr_pct, volume_pct, rsi_max):
    if not (bar.rsi < rsi_max and bar.atr > atr_pct / 100 * bar.mean_atr):
        return False
    return Fraction(bar.volume) > Fraction(volume_pct, 100) * Fraction(bar.volume_ma20)


def _rules(bar, recent):
    previous = recent[1]
    bar.rsi_rose = bar.close != previous.close and bar.rsi > previous.rsi
    hammer = bar.hammer == 100
    shooting_star = bar.shooting_star == -100
    macd_bearish = bar.macd_hist < 0
    bullish_engulfing = bar.engulfing == 100
    bearish_engulfing = bar.engulfing == -100
    strict = [
        bar.rsi > previous.rsi and bar.close < previous.close and hammer,
        macd_bearish and previous.macd_hist > 0 and shooting_star,
        previous.close < previous.lower_band
        and bar.close > bar.lower_band
        and bar.rsi > 50
        and bullish_engulfing,
        is_volatility_spike(bar, 130, 150, 30),
    ]
    relaxed = [
        bar.rsi_rose and previous.rsi_rose and hammer,
        macd_bearish and shooting_star,
        bar.close < 1.01 * bar.lower_band and bar.rsi > 45 and bullish_engulfing,
        is_volatility_spike(bar, 110, 120, 35),
    ]

    def get_triggered_rules(*flags):
        return {rule_no for rule_no, flag in enumerate(flags, start=1) if flag}

    bar.strict = get_triggered_rules(
        *strict, bar.rsi > 70 and macd_bearish and bearish_engulfing
    )
    bar.relaxed = get_triggered_rules(
        *relaxed, bar.rsi > 65 and macd_bearish and bearish_engulfing
    )
    bar.strict_rules = bar.strict_combos = get_triggered_rules(
        *strict, bar.rsi > 70 and macd_bearish and bullish_engulfing
    )
    bar.relaxed_rules = get_triggered_rules(
        *relaxed, bar.rsi > 65 and macd_bearish and bullish_engulfing
    )
    bar.relaxed_combos = bar.relaxed_rules | get_triggered_rules(
        bar.rsi_rose and hammer
    )
    bar.trigger_34 = " + ".join(
        f"Strategy {rule_no}" for rule_no in sorted(bar.relaxed & {3, 4})
    )
    bar.signal_34, bar.signal_24 = int(bool(bar.trigger_34)), -int(
        bool(bar.relaxed & {2, 4})
    )
    bar.signal_25, bar.trigger_24 = int(bar.macd_hist > 0 and bullish_engulfing), ""
    bar.trigger_25 = bar.signal_25 * (
        "Strategy 2 + Strategy 5" if bar.rsi > 65 else "Strategy 2"
    )


def quantile(values, q):
    if not values:
        return UNSET
    values = sorted(values)
    rank = Fraction(str(q)) * (len(values) - 1)
    lower = values[math.floor(rank)]
    upper = values[math.ceil(rank)]
    return lower + (upper - lower) * float(rank % 1)


def mfi_thresholds(bars):
    values = [bar.mfi for bar in bars if "mfi" in bar]
    return {
        "value_count": len(values),
        "mfi_low": quantile(values, 0.2),
        "mfi_high": quantile(values, 0.8),
    }


def mfi_signal(bar, thresholds):
    return int(bar.mfi < thresholds["mfi_low"]) - int(bar.mfi > thresholds["mfi_high"])


def _exact_ad_step(bar):
    high, low, close, volume = (Fraction(bar[name]) for name in OHLCV_COLUMNS[1:])
    return (2 * close - low - high) / (high - low) * volume if high > low else 0


def add_volume_signals(bars):
    thresholds = mfi_thresholds(bars)
    for bar in bars:
        bar.signal_obv = bar.signal_ad = bar.signal_adosc = bar.signal_mfi = (
            bar.signal_bop
        ) = 0
    for previous, bar in pairwise(bars[::3]):
        bar.signal_obv = sign(bar.obv - previous.obv)
        bar.signal_ad = sign(
            sum(map(_exact_ad_step, bars[previous.bar_no + 1 : bar.bar_no + 1]))
        )
        bar.signal_adosc, bar.signal_bop = sign(bar.adosc), sign(bar.bop)
        bar.signal_mfi = mfi_signal(bar, thresholds)


def simulate_trades(bars, key):
    """Backtest one signal, recording position, equity and peak equity on each bar in place. Return the trades."""
    cash = 10_000.0
    units = 0.0
    peak = 10_000.0
    trades = []
    for bar in bars:
        if bar[f"signal_{key}"] == (-1 if units else 1):
            trade_return = (
                (bar.close - trades[-1]["price"]) / trades[-1]["price"]
                if units
                else None
            )
            trades.append(
                {
                    "ts": bar.ts,
                    "side": "sell" if units else "buy",
                    "price": bar.close,
                    "trade_return": trade_return,
                }
            )
            cash, units = units * bar.close, cash / bar.close
        equity = cash + units * bar.close
        peak = max(peak, equity)
        bar.update(
            {f"long_{key}": units > 0, f"equity_{key}": equity, f"peak_{key}": peak}
        )
    return trades
