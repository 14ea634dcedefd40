"""Market-signal analytics on Spark: bars, indicators, candlestick patterns, rules, backtests, models and live jobs."""
