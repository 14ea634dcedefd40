"""Spark SQL column definitions: indicators, candlestick patterns, rules, model features and scalar helpers."""
