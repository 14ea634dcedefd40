"""Expected output of each job for a directory of input tables. Rows may have more fields than the job returns."""

import itertools
import math
from collections import Counter
from fractions import Fraction
from functools import cached_property, partialmethod
from statistics import mean

import pyarrow.parquet as pq

from tests.brute_force import parsing, series
from tests.brute_force.series import (
    MINUTE_MICROS,
    PATTERNS,
    OHLCV_COLUMNS,
    Row,
    group_rows,
    measure,
    compute_indicators_by_symbol,
    sign,
)
from tests.support import table_to_dicts

BULLISH, BEARISH = {1, 3, 4}, {2, 5}
RULE_NAMES = [
    "RSI Divergence + Hammer",
    "MACD Flip + ShootingStar",
    "Bollinger Rebound + RSI + Engulfing",
    "ATR Spike + Volume Surge + RSI<30",
    "RSI>70 + MACD Cross + BearishEngulfing",
]
TRIGGERS = {
    "strict": [
        *RULE_NAMES[:2],
        "Bollinger Rebound + RSI + BullishEngulfing",
        *RULE_NAMES[3:],
    ],
    "relaxed": [
        "RSI up 3 bars + Hammer",
        "MACD < Signal + ShootingStar",
        "Near Lower BB + RSI>45 + BullishEngulfing",
        "ATR↑ + Vol↑ + RSI<35",
        "RSI>65 + MACD<Signal + BearishEngulfing",
    ],
}
COMBOS = {
    "1 + 3": {1, 3},
    "2 + 5": {2, 5},
    "2 + 4": {2, 4},
    "3 + 4": {3, 4},
    "1 + 2 + 4": {1, 2, 4},
}
SCORECARDS = ("strict_rules", "relaxed_rules", "strict_combos", "relaxed_combos")
STRATEGIES = {"3+4": "34", "2+5": "25", "2+4": "24"}
INDICATORS = ["OBV", "AD", "ADOSC", "MFI", "BOP"]
DIRECTIONS = {1: "UP", -1: "DOWN", 0: "NONE"}


def flatten_groups(groups):
    return [row for rows in groups.values() for row in rows]


def with_bar_keys(bar, **fields):
    return {
        name: bar[name] for name in ("symbol", "ts", "poll_id", "close") if name in bar
    } | fields


def accuracy_metrics(outcomes):
    count, hits = len(outcomes), sum(outcomes)
    text = f"{round(Fraction(10_000 * hits, count)) / 100:.2f}%" if count else "N/A"
    return {
        "signal_count": count,
        "hits": hits,
        "accuracy": hits / count if count else None,
        "accuracy_text": text,
    }


def is_correct_prediction(bar, rules):
    return bool(rules & {1: BULLISH, -1: BEARISH, 0: set()}[sign(bar.next_return)])


def scorecard(bars_by_symbol, name, timestamps=None):
    rows = []
    for symbol, bars in bars_by_symbol.items():
        tested_bars = [
            bar for bar in bars[:-1] if timestamps is None or bar.ts in timestamps
        ]
        signal_bars = [bar for bar in tested_bars if bar[name]]
        labels = {"symbol": symbol, "scorecard": name, "tested_bars": len(tested_bars)}
        if name.endswith("rules"):
            for rule_no, strategy in enumerate(RULE_NAMES, start=1):
                outcomes = [
                    is_correct_prediction(bar, {rule_no})
                    for bar in signal_bars
                    if rule_no in bar[name]
                ]
                rows.append(
                    Row(
                        labels,
                        rule_no=rule_no,
                        strategy=strategy,
                        **accuracy_metrics(outcomes),
                    )
                )
        else:
            for label, rules in COMBOS.items():
                outcomes = [
                    is_correct_prediction(bar, bar[name])
                    for bar in signal_bars
                    if rules & bar[name]
                ]
                strategy = f"Strategy {label}" + " (strict)" * name.startswith("strict")
                rows.append(
                    Row(labels, strategy=strategy, **accuracy_metrics(outcomes))
                )
    return rows


def pattern_rows(bar, keep_zero=False):
    for pattern, column in PATTERNS.items():
        signal = (
            -sign(bar[column]) if pattern == "GravestoneDoji" else sign(bar[column])
        )
        if signal or keep_zero:
            row = with_bar_keys(
                bar,
                pattern=pattern,
                code=bar[column],
                signal=signal,
                direction=DIRECTIONS[signal],
            )
            yield row | {
                "hit": signal * bar.next_return > 0,
                "is_last": bar.bars_after == 0,
            }


def strategy_entries(bars, names=tuple(STRATEGIES)):
    return [
        Row(
            bar,
            strategy=name,
            source=name,
            signal_type="bearish" if name == "2+4" else "bullish",
            price=bar.close,
            trigger_text=bar[f"trigger_{STRATEGIES[name]}"],
        )
        for bar, name in itertools.product(bars, names)
        if bar[f"signal_{STRATEGIES[name]}"]
    ]


def strategy_scores(bars_by_symbol):
    rows = []
    for (symbol, bars), (name, key) in itertools.product(
        bars_by_symbol.items(), STRATEGIES.items()
    ):
        signal_bars = [bar for bar in bars[:-1] if bar[f"signal_{key}"]]
        metrics = Row(
            accuracy_metrics(
                [bar[f"signal_{key}"] * bar.next_return > 0 for bar in signal_bars]
            ),
            symbol=symbol,
            strategy=name,
        )
        metrics.mean_return = (
            mean(bar.next_return for bar in signal_bars) if signal_bars else None
        )
        metrics.is_waiting = bars[-1][f"signal_{key}"] != 0
        rows.append(
            Row(metrics, settled=len(signal_bars), hit_rate=metrics.accuracy or 0.0)
        )
    return rows


def judged(call):
    """Add the bar return and hit flag to a prediction. Return None if it is excluded from the prediction log."""
    current_close = call["close_now"]
    prev_close = call["close_prev"]
    if not (call["prediction"] or "").startswith(("UP", "DOWN")) or None in (
        current_close,
        prev_close,
    ):
        return None
    if not (math.isfinite(current_close) and math.isfinite(prev_close) and prev_close):
        return None
    bar_return = (current_close - prev_close) / prev_close
    return Row(
        call,
        bar_return=bar_return,
        hit=int(bar_return != 0 and call["prediction"] == DIRECTIONS[sign(bar_return)]),
    )


def settled(pending, bars_by_symbol):
    bars = {(bar.symbol, bar.ts): bar for bar in flatten_groups(bars_by_symbol)}
    results_by_id = {}
    for prediction in pending:
        bar = bars.get((prediction["symbol"], prediction["ts"]), Row())
        results_by_id[prediction["prediction_id"]] = judged(
            Row(prediction, close_prev=bar.close, close_now=bar.next_close)
        )
    return list(filter(None, results_by_id.values()))


class ExpectedResults:
    """Computes expected results, with one method named after each job."""

    def __init__(self, data_dir):
        self.data_dir = str(data_dir)

    def table(self, name):
        return table_to_dicts(pq.read_table(f"{self.data_dir}/{name}.parquet"))

    @cached_property
    def archive(self):
        return series.clean(self.table("minute_bars"))

    @cached_property
    def minutes(self):
        return compute_indicators_by_symbol(self.archive)

    @cached_property
    def five_minutes(self):
        return compute_indicators_by_symbol(self.resample_5min())

    @cached_property
    def live(self):
        return compute_indicators_by_symbol(series.clean(self.table("live_bars")))

    @cached_property
    def feed(self):
        return compute_indicators_by_symbol(series.accept(self.table("live_bars")))

    @cached_property
    def polls(self):
        polls = {poll["poll_id"]: poll for poll in self.table("kline_polls")}.values()
        for poll in polls:
            klines = parsing.klines(poll.pop("payload")) or []
            poll["bars"] = measure(kline | poll for kline in klines)
        return list(polls)

    @cached_property
    def tested_bars(self):
        return [poll["bars"][-2] for poll in self.polls if poll["bars"]]

    @cached_property
    def lines(self):
        lines = self.table("bar_csv_lines")
        headers = {
            line["file_id"]: line["line_text"] for line in lines if line["line_no"] == 1
        }
        data_lines = [
            line
            for line in lines
            if line["line_no"] > 1 and (line["line_text"] or "").strip(" ")
        ]
        return [
            (
                line,
                parsing.parse_csv_bar(headers.get(line["file_id"]), line["line_text"]),
            )
            for line in data_lines
        ]

    @cached_property
    def trades(self):
        trades = {}
        for symbol, bars in self.minutes.items():
            series.add_volume_signals(bars)
            trades |= {
                (symbol, name): series.simulate_trades(bars, name.lower())
                for name in INDICATORS
            }
        return trades

    def load_bar_files(self):
        return [line | bar for line, bar in self.lines if isinstance(bar, dict)]

    def bar_file_rejects(self):
        return [
            Row(line, reason=reason)
            for line, reason in self.lines
            if isinstance(reason, str)
        ]

    def merge_bar_files(self):
        stored = {
            (bar["symbol"], bar["ts"]): Row(bar, outcome="unchanged")
            for bar in self.archive
        }
        merged = dict(stored)
        for bar in sorted(
            self.load_bar_files(), key=lambda bar: (bar["file_id"], bar["line_no"])
        ):
            existing = stored.get((bar["symbol"], bar["ts"]))
            outcome = (
                "inserted"
                if not existing
                else (
                    "unchanged"
                    if all(existing[c] == bar[c] for c in OHLCV_COLUMNS)
                    else "updated"
                )
            )
            merged[bar["symbol"], bar["ts"]] = Row(bar, outcome=outcome)
        return list(merged.values())

    def clean_bars(self):
        return flatten_groups(self.minutes)

    forward_returns = moving_averages = bollinger_bands = rsi_14 = atr_14 = (
        macd_lines
    ) = clean_bars
    on_balance_volume = ad_oscillator = money_flow_index = balance_of_power = clean_bars
    engulfing_patterns = hammer_patterns = single_candle_patterns = (
        piercing_patterns
    ) = star_patterns = clean_bars

    def three_line_strike(self):
        return [
            with_bar_keys(bar, code=bar.three_line_strike) for bar in self.clean_bars()
        ]

    def bar_quality_report(self):
        rows = []
        for symbol, raw_bars in group_rows(self.table("minute_bars"), "symbol").items():
            timestamps = [bar.ts for bar in self.minutes.get(symbol, [])]
            gaps = [
                (end - start) // 10**6
                for start, end in itertools.pairwise(timestamps)
                if end - start > MINUTE_MICROS
            ]
            valid_count = sum(map(series.is_valid, raw_bars))
            rows.append(
                {
                    "symbol": symbol,
                    "raw_rows": len(raw_bars),
                    "invalid_rows": len(raw_bars) - valid_count,
                    "superseded_rows": valid_count - len(timestamps),
                    "bars": len(timestamps),
                    "late_rows": sum(
                        bar["received_at"] - bar["ts"] > 10 * MINUTE_MICROS
                        for bar in raw_bars
                    ),
                    "first_ts": min(timestamps, default=None),
                    "last_ts": max(timestamps, default=None),
                    "gaps": len(gaps),
                    "longest_gap_seconds": max(gaps, default=0),
                }
            )
        return rows

    def resample_5min(self):
        return series.resample(self.archive, 5)

    def resample_timeframes(self):
        return [
            bar
            for width in (15, 60, 240, 1440)
            for bar in series.resample(self.archive, width)
        ]

    def series_head_and_tail(self):
        return [
            bar for bar in self.clean_bars() if bar.bar_no < 5 or bar.bars_after < 50
        ]

    def indicator_table(self):
        return flatten_groups(self.five_minutes)

    def refreshed_after(self, initial_load):
        stored = {(bar["symbol"], bar["ts"]): bar for bar in series.clean(initial_load)}
        for bar in self.clean_bars():
            existing = stored.get((bar.symbol, bar.ts))
            bar.outcome = (
                "new"
                if not existing
                else (
                    "kept"
                    if all(existing[name] == bar[name] for name in OHLCV_COLUMNS)
                    else "revised"
                )
            )
        return self.clean_bars()

    def fetch_window_drift(self):
        rows = []
        for bars in self.live.values():
            fetched = measure(
                {name: bar[name] for name in ("ts", *OHLCV_COLUMNS)}
                for bar in bars[-1000:]
            )
            comparisons = itertools.product(
                ("rsi", "atr", "obv", "ad"),
                {"full": bars[-1], "fetch": fetched[-1]}.items(),
            )
            rows.append(
                with_bar_keys(
                    bars[-1],
                    bars=len(bars),
                    **{
                        f"{name}_{kind}": bar[name] for name, (kind, bar) in comparisons
                    },
                )
            )
        return rows

    def pattern_signals(self):
        return [signal for bar in self.clean_bars() for signal in pattern_rows(bar)]

    def pattern_scorecard(self):
        grouped_signals = group_rows(
            (signal for signal in self.pattern_signals() if not signal["is_last"]),
            "symbol",
            "pattern",
        )
        return [
            Row(
                accuracy_metrics(
                    [signal["hit"] for signal in grouped_signals[symbol, pattern]]
                ),
                symbol=symbol,
                pattern=pattern,
            )
            for symbol, pattern in itertools.product(self.minutes, PATTERNS)
        ]

    def pattern_priority_list(self):
        remaining, selected = [
            signal for signal in self.pattern_signals() if not signal["is_last"]
        ], []
        while candidates := [
            signals
            for _, signals in sorted(group_rows(remaining, "pattern").items())
            if len(signals) >= 20
        ]:
            best = max(
                candidates,
                key=lambda signals: (
                    Fraction(sum(s["hit"] for s in signals), len(signals)),
                    len(signals),
                ),
            )
            outcomes = [signal["hit"] for signal in best]
            selected.append(
                Row(
                    accuracy_metrics(outcomes),
                    pattern=best[0]["pattern"],
                    round_no=len(selected) + 1,
                )
            )
            covered = group_rows(best, "symbol", "ts")
            remaining = [
                signal
                for signal in remaining
                if (signal["symbol"], signal["ts"]) not in covered
            ]
        return selected

    def crossovers(self):
        pairs = {
            "macd_signal": ("macd", "macd_signal"),
            "close_lower_band": ("close", "lower_band"),
        }
        return [
            with_bar_keys(
                bar, line_pair=name, direction=DIRECTIONS[sign(bar[a] - bar[b])]
            )
            for bars in self.minutes.values()
            for previous, bar in itertools.pairwise(bars)
            for name, (a, b) in (pairs | {"ma5_ma20": ("ma5", "ma20")}).items()
            if sign(previous[a] - previous[b]) * sign(bar[a] - bar[b]) == -1
        ]

    @staticmethod
    def flags(bar, family):
        fired_rules = bar[family]
        return with_bar_keys(
            bar,
            family=family,
            fired_rules=",".join(map(str, sorted(fired_rules))),
            bullish_combined=int(bool(fired_rules & BULLISH)),
            bearish_combined=-int(bool(fired_rules & BEARISH)),
            **{f"rule_{rule_no}": rule_no in fired_rules for rule_no in range(1, 6)},
        )

    def strict_signals(self):
        return [self.flags(bar, "strict") for bar in self.clean_bars()]

    def relaxed_signals(self):
        return [self.flags(bar, "relaxed") for bar in self.clean_bars()]

    def signal_events(self, bars=None):
        return [
            with_bar_keys(
                bar,
                family=family,
                rule_no=rule_no,
                price=bar.close,
                trigger_text=trigger_texts[rule_no - 1],
            )
            | {
                "signal_type": "bullish" if rule_no in BULLISH else "bearish",
                "source": family,
            }
            for bar in (self.clean_bars() if bars is None else bars)
            for family, trigger_texts in TRIGGERS.items()
            for rule_no in bar[family]
        ]

    strategy_signals = indicator_table

    def backtest(self, name):
        return scorecard(self.minutes, name)

    backtest_strict_rules = partialmethod(backtest, "strict_rules")
    backtest_relaxed_rules = partialmethod(backtest, "relaxed_rules")
    backtest_strict_combos = partialmethod(backtest, "strict_combos")
    backtest_relaxed_combos = partialmethod(backtest, "relaxed_combos")

    def research_run(self):
        merged = compute_indicators_by_symbol(self.merge_bar_files())
        return [row for name in SCORECARDS for row in scorecard(merged, name)]

    def backtest_timeframes(self, widths=(5, 15, 60, 240, 1440), timestamps=None):
        indicators_by_width = {
            width: compute_indicators_by_symbol(series.resample(self.archive, width))
            for width in widths
        }
        return [
            Row(row, width_minutes=width)
            for width, name in itertools.product(widths, SCORECARDS)
            for row in scorecard(indicators_by_width[width], name, timestamps)
        ]

    def strategy_scorecard(self):
        return strategy_scores(self.five_minutes)

    def rule_accuracy_by_month(self):
        signals = [
            with_bar_keys(
                bar,
                family=family,
                rule_no=rule_no,
                hit=is_correct_prediction(bar, {rule_no}),
            )
            | {"month_start": parsing.micros_to_datetime(bar.ts).date().replace(day=1)}
            for bar, family in itertools.product(self.clean_bars(), TRIGGERS)
            for rule_no in bar[f"{family}_rules"]
            if bar.bars_after
        ]
        return [
            Row(
                group[0],
                symbols=len(group_rows(group, "symbol")),
                **accuracy_metrics([signal["hit"] for signal in group]),
            )
            for group in group_rows(
                signals, "month_start", "family", "rule_no"
            ).values()
        ]

    def combo_search(self):
        subsets = [
            set(rules)
            for size in range(1, 6)
            for rules in itertools.combinations(range(1, 6), size)
        ]
        rows = []
        for (symbol, bars), family in itertools.product(self.minutes.items(), TRIGGERS):
            signal_bars, candidates = [bar for bar in bars[:-1] if bar[family]], []
            for rules in subsets:
                outcomes = [
                    is_correct_prediction(bar, bar[family] & rules)
                    for bar in signal_bars
                    if bar[family] & rules
                ]
                candidates.append(
                    Row(
                        accuracy_metrics(outcomes),
                        members="+".join(map(str, sorted(rules))),
                    )
                )
            candidates.sort(
                key=lambda c: (
                    c.accuracy is None,
                    -(c.accuracy or 0),
                    -c.signal_count,
                    c.members,
                )
            )
            rows += [
                Row(candidate, symbol=symbol, family=family, place=rank)
                for rank, candidate in enumerate(candidates, start=1)
            ]
        return rows

    def rule_threshold_sweep(self):
        rows = []
        for symbol, bars in self.minutes.items():
            oversold = [bar for bar in bars[:-1] if bar.rsi < 35]
            for thresholds in itertools.product(
                (110, 120, 130), (120, 130, 140, 150), range(30, 36)
            ):
                outcomes = [
                    bar.next_return > 0
                    for bar in oversold
                    if series.is_volatility_spike(bar, *thresholds)
                ]
                labels = dict(
                    zip(("atr_pct", "volume_pct", "rsi_max"), thresholds, strict=True)
                )
                rows.append(Row(accuracy_metrics(outcomes), symbol=symbol, **labels))
        return rows

    def rule_relaxation(self):
        rows = []
        for symbol, bars in self.minutes.items():
            tested_bars = bars[33:-1]
            for step in range(16 if tested_bars else 0):
                signal_bars = [
                    bar
                    for bar in tested_bars
                    if series.is_volatility_spike(
                        bar, 130 - 4 * step, 150 - 6 * step, 30 + step
                    )
                ]
                target_reached = 50 * len(signal_bars) >= len(tested_bars)
                if target_reached or step == 15:
                    metrics = accuracy_metrics(
                        [bar.next_return > 0 for bar in signal_bars]
                    )
                    rows.append(
                        Row(
                            metrics,
                            symbol=symbol,
                            tested_bars=len(tested_bars),
                            step_no=step,
                            reached=target_reached,
                        )
                    )
                    break
        return rows

    def mfi_thresholds(self):
        return [
            Row(series.mfi_thresholds(bars), symbol=symbol)
            for symbol, bars in self.minutes.items()
        ]

    def mfi_signals_past_only(self):
        rows = []
        for bars in self.minutes.values():
            holdout_size = math.ceil(len(bars) / 5)
            thresholds = series.mfi_thresholds(bars[:-holdout_size])
            sampled_bars = [
                bar
                for bar in bars[-holdout_size:]
                if bar.bar_no and bar.bar_no % 3 == 0
            ]
            rows += [
                with_bar_keys(
                    bar,
                    mfi=bar.mfi,
                    signal=series.mfi_signal(bar, thresholds),
                    **thresholds,
                )
                for bar in sampled_bars
            ]
        return rows

    def volume_signals(self):
        return self.clean_bars() if self.trades else []

    position_state = volume_signals

    def trade_log(self):
        return [
            Row(trade, symbol=symbol, indicator=name, trade_no=trade_no)
            for (symbol, name), trades in self.trades.items()
            for trade_no, trade in enumerate(trades, start=1)
        ]

    def equity_summary(self):
        return [
            {
                "symbol": symbol,
                "indicator": name,
                "final_balance": self.minutes[symbol][-1][f"equity_{name.lower()}"],
            }
            | {
                f"{side}_count": sum(trade["side"] == side for trade in trades)
                for side in ("buy", "sell")
            }
            for (symbol, name), trades in self.trades.items()
        ]

    def volume_study(self):
        rows = []
        for candidates in group_rows(self.equity_summary(), "symbol").values():
            for rank in (1, 2, 3):
                max_balance = max(
                    candidate["final_balance"] for candidate in candidates
                )
                best = next(
                    candidate
                    for candidate in candidates
                    if math.isclose(
                        candidate["final_balance"], max_balance, rel_tol=1e-9
                    )
                )
                candidates.remove(best)
                rows.append(Row(best, place=rank))
        return rows

    def equity_curve(self):
        rows = []
        for symbol, name in self.trades:
            bars, key = self.minutes[symbol], name.lower()
            for bar in {bar.ts // (1440 * MINUTE_MICROS): bar for bar in bars}.values():
                daily_row = with_bar_keys(
                    bar,
                    indicator=name,
                    trade_date=parsing.micros_to_datetime(bar.ts).date(),
                    equity=bar[f"equity_{key}"],
                )
                rows.append(
                    Row(
                        daily_row,
                        peak_equity=bar[f"peak_{key}"],
                        hold_equity=10_000 * bar.close / bars[0].close,
                    )
                )
        return rows

    def features(self, strategy_key):
        feature_names = "close volume rsi macd macd_signal macd_hist atr mean_atr volume_ma20 shooting_star obv ad adosc mfi"
        source_columns = {
            name: name for name in [*feature_names.split(), "engulfing"]
        } | {"bop": "bop_model"}
        return [
            with_bar_keys(
                bar,
                target=bar[f"target_{strategy_key}"],
                row_no=bar.bar_no - 35,
                row_count=len(bars) - 36,
            )
            | {
                name + suffix: bars[bar.bar_no - lag][column]
                for name, column in source_columns.items()
                for lag, suffix in enumerate(["", "_lag1", "_lag2"])
            }
            for bars in self.five_minutes.values()
            for bar in bars[35:-1]
        ]

    features_24 = partialmethod(features, "24")
    features_25 = partialmethod(features, "25")

    def decode_klines(self):
        bars = [bar for poll in self.polls for bar in poll["bars"]]
        for bar in bars:
            bar.is_forming = bar.bars_after == 0
        return bars

    def dashboard_snapshot(self):
        rows = []
        for polls in group_rows(
            (poll for poll in self.polls if poll["bars"]), "symbol"
        ).values():
            for bar in max(
                polls, key=lambda poll: (poll["polled_at"], poll["poll_id"])
            )["bars"][-50:]:
                triggers = {
                    name: bar[name] * (bar.bars_after == 1)
                    for name in ("trigger_34", "trigger_25")
                }
                marker_price = 1.005 * bar.close if any(triggers.values()) else None
                rows.append(
                    Row(
                        bar,
                        is_forming=bar.bars_after == 0,
                        marker_price=marker_price,
                        **triggers,
                    )
                )
        return rows

    def dashboard_scores(self):
        return [
            {
                "symbol": forming.symbol,
                "poll_id": forming.poll_id,
                "klines": forming.bar_no + 1,
            }
            | {f"forming_{name}": forming[name] for name in ("ts", "close", "rsi")}
            | {f"closed_{name}": closed[name] for name in ("ts", "close", "macd_hist")}
            for *_, closed, forming in group_rows(
                self.dashboard_snapshot(), "symbol"
            ).values()
        ]

    def poll_coverage(self):
        rows = []
        for symbol, polls in group_rows(self.polls, "symbol").items():
            tested_ts = [poll["bars"][-2].ts for poll in polls if poll["bars"]]
            untested_ts = {bar.ts for poll in polls for bar in poll["bars"][:-1]} - set(
                tested_ts
            )
            first_ts, last_ts = min(tested_ts, default=None), max(
                tested_ts, default=None
            )
            rows.append(
                {
                    "symbol": symbol,
                    "polls": len(polls),
                    "failed_polls": len(polls) - len(tested_ts),
                    "tested_bars": len(set(tested_ts)),
                    "repeat_tests": len(tested_ts) - len(set(tested_ts)),
                    "missed_bars": sum(first_ts < ts < last_ts for ts in untested_ts),
                    "first_ts": first_ts,
                    "last_ts": last_ts,
                }
            )
        return rows

    def read_signal_history(self):
        rows = []
        for entry in self.table("signal_history"):
            ts = parsing.parse_epoch_micros(entry["ts_text"], allow_offset=True)
            if ts is not None and entry["signal_type"] in ("bullish", "bearish"):
                time_fields = {
                    "ts": ts,
                    "ts_text": parsing.format_singapore_time(ts),
                    "local_time": parsing.format_singapore_time(ts)[:19],
                }
                rows.append(
                    Row(
                        entry,
                        trigger_text=entry["trigger_text"] or "",
                        source="history",
                        **time_fields,
                    )
                )
        return rows

    export_signal_csv = read_signal_history

    def append_signal_log(self):
        return self.read_signal_history() + strategy_entries(
            self.tested_bars, ("3+4", "2+5")
        )

    def compact_signal_log(self):
        rows = []
        for entries in group_rows(
            self.read_signal_history(), "symbol", "ts", "signal_type", "trigger_text"
        ).values():
            prices = [
                entry.price
                for entry in entries
                if entry.price is not None and math.isfinite(entry.price)
            ]
            price_range = {
                "min_price": min(prices, default=None),
                "max_price": max(prices, default=None),
            }
            rows.append(Row(entries[0], copies=len(entries), **price_range))
        return rows

    def backfill_signal_log(self):
        logged = group_rows(
            self.read_signal_history(), "symbol", "ts", "signal_type", "trigger_text"
        )
        entries = strategy_entries(flatten_groups(self.live), ("3+4", "2+5"))
        return [
            entry
            for entry in entries
            if (entry.symbol, entry.ts, "bullish", entry.trigger_text) not in logged
        ]

    def signal_log_scorecard(self):
        returns = {
            (bar.symbol, bar.ts): bar.next_return
            for bar in flatten_groups(self.live)
            if bar.bars_after
        }
        rows = []
        for signals in group_rows(
            self.compact_signal_log(), "symbol", "signal_type", "trigger_text"
        ).values():
            matched_returns = [
                returns[signal.symbol, signal.ts]
                for signal in signals
                if (signal.symbol, signal.ts) in returns
            ]
            hits = sum(
                sign(next_return) == (1 if signals[0].signal_type == "bullish" else -1)
                for next_return in matched_returns
            )
            metrics = {
                "hit_rate": hits / max(len(matched_returns), 1),
                "mean_return": mean(matched_returns) if matched_returns else None,
            }
            rows.append(
                Row(
                    signals[0],
                    signal_count=len(signals),
                    settled=len(matched_returns),
                    hits=hits,
                    **metrics,
                )
            )
        return rows

    def history_in_range(self):
        chart_ranges = {
            symbol: range(bars[-50:][0].ts, bars[-1].ts + 1)
            for symbol, bars in self.live.items()
        }
        return [
            entry
            for entry in self.read_signal_history()
            if entry.ts in chart_ranges.get(entry.symbol, ())
        ]

    def prediction_log(self):
        return list(filter(None, map(judged, self.table("prediction_calls"))))

    def prediction_hit_rate(self):
        rows = []
        for symbol, calls in group_rows(
            self.table("prediction_calls"), "symbol"
        ).items():
            metrics = Row(
                accuracy_metrics([call.hit for call in map(judged, calls) if call]),
                symbol=symbol,
                calls=len(calls),
            )
            rows.append(
                Row(
                    metrics,
                    logged=metrics.signal_count,
                    hit_rate=metrics.accuracy or 0.0,
                )
            )
        return rows

    def resolve_predictions(self):
        return settled(self.table("pending_predictions"), self.live)

    def confusion_matrix(self):
        rows = []
        for symbol, calls in group_rows(
            self.table("prediction_calls"), "symbol"
        ).items():
            cell_counts = Counter(
                (
                    DIRECTIONS[sign(call["close_now"] - call["close_prev"])],
                    call["prediction"],
                )
                for call in calls
                if call["prediction"] in DIRECTIONS.values()
                and all(
                    0 < (call[name] or 0) < math.inf
                    for name in ("close_now", "close_prev")
                )
            )
            for cell in itertools.product(set(itertools.chain(*cell_counts)), repeat=2):
                rows.append(
                    Row(
                        symbol=symbol,
                        actual=cell[0],
                        predicted=cell[1],
                        calls=cell_counts[cell],
                    )
                )
        return rows

    def classification_report(self):
        rows = []
        metric_names = ("precision_score", "recall_score", "f1_score")
        for symbol, cells in group_rows(self.confusion_matrix(), "symbol").items():
            class_rows, total = [], sum(cell.calls for cell in cells)
            diagonal = {
                cell.actual: cell.calls
                for cell in cells
                if cell.actual == cell.predicted
            }
            for label, true_positives in diagonal.items():
                support = sum(cell.calls for cell in cells if cell.actual == label)
                precision = true_positives and true_positives / sum(
                    cell.calls for cell in cells if cell.predicted == label
                )
                recall = true_positives and true_positives / support
                scores = (
                    precision,
                    recall,
                    true_positives and 2 / (1 / precision + 1 / recall),
                )
                class_rows.append(
                    Row(
                        zip(metric_names, scores, strict=True),
                        symbol=symbol,
                        label=label,
                        support=support,
                    )
                )
            summary = {"symbol": symbol, "support": total}
            weighted_avg = {
                name: sum(row[name] * row.support for row in class_rows) / total
                for name in metric_names
            }
            rows += [
                *class_rows,
                Row(summary, label="accuracy", f1_score=sum(diagonal.values()) / total),
                Row(
                    summary,
                    label="macro avg",
                    **{
                        name: mean(row[name] for row in class_rows)
                        for name in metric_names
                    },
                ),
                Row(summary, label="weighted avg", **weighted_avg),
            ]
        return rows

    def live_strategy_34(self):
        signals = [
            Row(bar, bullish_combined=bar.signal_34, trigger_text=bar.trigger_34)
            for bar in self.tested_bars
        ]
        return [
            Row(bar, local_time=parsing.format_singapore_time(bar.ts)[:19])
            for bar in signals
        ]

    def live_strategy_25(self):
        return [
            Row(bar, bullish_combined=bar.signal_25, trigger_text=bar.trigger_25)
            for bar in self.tested_bars
        ]

    def live_strategy_24(self):
        return [poll["bars"][-1] for poll in self.polls if len(poll["bars"]) >= 36]

    def live_pattern_scan(self):
        return [
            signal
            for bar in self.tested_bars
            for signal in pattern_rows(bar, keep_zero=True)
        ]

    def live_rule_alerts(self):
        return [
            self.flags(bar, family)
            for bar, family in itertools.product(self.tested_bars, TRIGGERS)
        ]

    def stream_poll_upsert(self):
        closed_bars = sorted(
            (bar for bar in self.decode_klines() if bar.bars_after),
            key=lambda b: (b.polled_at, b.poll_id),
        )
        return [
            Row(versions[-1], first_seen_at=versions[0].polled_at)
            for versions in group_rows(closed_bars, "symbol", "ts").values()
        ]

    def stream_closed_bars(self):
        on_time_bars = [
            bar
            for bar in filter(series.is_valid, self.table("minute_bars"))
            if bar["ts"]
            <= bar["received_at"]
            < bar["ts"] - bar["ts"] % (5 * MINUTE_MICROS) + 15 * MINUTE_MICROS
        ]
        max_event_time = max((bar["ts"] for bar in on_time_bars), default=0)
        return [
            bar
            for bar in series.resample(series.clean(on_time_bars), 5)
            if bar["ts"] + 15 * MINUTE_MICROS <= max_event_time
        ]

    def stream_indicators(self):
        return flatten_groups(self.feed)

    def stream_scores(self):
        return [bar for bar in flatten_groups(self.feed) if bar.bar_no >= 35]

    def score_saved_models(self):
        return [bar for bar in flatten_groups(self.live) if bar.bar_no >= 35]

    def stream_signals(self):
        return strategy_entries(flatten_groups(self.feed))

    def stream_minutes_to_signals(self):
        return strategy_entries(
            flatten_groups(compute_indicators_by_symbol(self.stream_closed_bars()))
        )

    def stream_hit_rate(self):
        return strategy_scores(self.feed)

    def stream_settle_predictions(self):
        return settled(self.table("pending_predictions"), self.feed)
