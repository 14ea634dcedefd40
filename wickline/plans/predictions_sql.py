"""Plain SQL equivalents of the jobs in ``predictions``."""

from wickline.operators.series_sql import LIVE_SQL, windowed_sql

_IS_DIRECTIONAL = "(prediction LIKE 'UP%' OR prediction LIKE 'DOWN%')"
_OUTCOME_EXPRS = """(close_now - close_prev) / close_prev AS bar_return,
    IF(prediction = 'UP' AND bar_return > 0 OR prediction = 'DOWN' AND bar_return < 0, 1, 0) AS hit"""


def settled_sql(bars: str) -> str:
    """Builds a query that settles pending predictions against the given bars."""
    return f"""
    SELECT prediction_id, symbol, ts, prediction, close AS close_prev, next_close AS close_now, {_OUTCOME_EXPRS}
    FROM (SELECT DISTINCT * FROM pending_predictions) JOIN {windowed_sql(bars)} USING (symbol, ts)
    WHERE {_IS_DIRECTIONAL} AND next_close IS NOT NULL"""


SETTLED_PREDICTIONS_SQL = settled_sql(LIVE_SQL)

PREDICTION_LOG_SQL = f"""
    SELECT call_id, symbol, ts, prediction, {_OUTCOME_EXPRS} FROM prediction_calls
    WHERE {_IS_DIRECTIONAL} AND isfinite(close_now) AND isfinite(close_prev) AND close_prev != 0"""

HIT_RATES_SQL = f"""
    SELECT symbol, count(*) AS calls, count(hit) AS logged, count(*) FILTER (hit = 1) AS hits,
        coalesce(avg(hit), 0) AS hit_rate
    FROM prediction_calls LEFT JOIN ({PREDICTION_LOG_SQL}) USING (call_id, symbol) GROUP BY symbol"""

CONFUSION_MATRIX_SQL = """
    WITH used AS (
        SELECT symbol, call_id, ['DOWN', 'NONE', 'UP'][sign(close_now - close_prev) + 2] AS actual,
            prediction AS predicted
        FROM prediction_calls
        WHERE prediction IN ('UP', 'DOWN', 'NONE')
            AND isfinite(close_now) AND isfinite(close_prev) AND close_now > 0 AND close_prev > 0
    ), classes AS (SELECT DISTINCT symbol, unnest([actual, predicted]) AS class FROM used)
    SELECT symbol, actual, predicted, count(call_id) AS calls
    FROM classes a (symbol, actual) JOIN classes p (symbol, predicted) USING (symbol)
        LEFT JOIN used USING (symbol, actual, predicted)
    GROUP BY ALL"""

CLASSIFICATION_REPORT_SQL = f"""
    WITH classes AS (
        SELECT symbol, actual AS label, calls,
            coalesce(calls / nullif(sum(calls) OVER (PARTITION BY symbol, predicted), 0), 0) AS p,
            coalesce(calls / nullif(sum(calls) OVER (PARTITION BY symbol, actual), 0), 0) AS r,
            IF(calls = 0, 0, 2 * p * r / (p + r)) AS f, sum(calls) OVER (PARTITION BY symbol, actual) AS n
        FROM ({CONFUSION_MATRIX_SQL}) QUALIFY actual = predicted
    )
    SELECT symbol, label, p AS precision_score, r AS recall_score, f AS f1_score, CAST(n AS BIGINT) AS support FROM (
        SELECT symbol, label, p, r, f, n FROM classes
        UNION ALL SELECT symbol, 'accuracy', NULL, NULL, sum(calls) / sum(n), sum(n) FROM classes GROUP BY symbol
        UNION ALL SELECT symbol, 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM classes GROUP BY symbol
        UNION ALL SELECT symbol, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)
        FROM classes GROUP BY symbol)"""
