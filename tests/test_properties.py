"""Property-based tests. Each example is a whole table, since one Spark job per row would be slow.

All text inputs are synthetic and deliberately corrupted.
"""

import json
import math
import random

import pyarrow as pa
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests import made_up
from tests.brute_force import parsing, series
from tests.brute_force.series import MINUTE_MICROS
from tests.support import assert_same_rows, create_bars_df
from wickline.operators.chunks import get_series_head_and_tail
from wickline.sources.bar_files import parse_lines
from wickline.sources.klines import decode_polls, explode_klines
from wickline.sources.signal_log import export_entries, read_exported_entries
from wickline.sources.storage import Store
from wickline.streaming.feed import filter_in_order_deliveries

few_examples = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def frame(spark, table_name, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(made_up.SCHEMAS[table_name]))
    )


def generate_mutations(text, alphabet, seed, count=1500):
    """Yield copies of ``text`` with up to two random character deletions, insertions or substitutions."""
    rng = random.Random(seed)
    for _ in range(count):
        characters = list(text)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(characters) + 1)
            characters[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
        yield "".join(characters)


@few_examples
@given(seed=st.integers())
def test_corrupted_csv_lines_get_correct_rejection_reason(spark, seed):
    header = "note,timestamp,open,high,low,close,volume"
    texts = list(
        generate_mutations(
            '"a ""b"",",2024-02-29 23:59:50, 2.5,"3",1e0,2,10',
            ' ,"\t\\0369.-+eEfx:\u0663',
            seed,
        )
    )
    lines = [
        {"file_id": 1, "line_no": i, "line_text": text}
        for i, text in enumerate([header, *texts], start=1)
    ]
    results = (parsing.parse_csv_bar(header, text) for text in texts)
    expected = [
        {"line_no": i, "reason": res if isinstance(res, str) else None}
        for i, res in enumerate(results, 2)
    ]
    assert_same_rows(
        parse_lines(frame(spark, "bar_csv_lines", lines)).select("line_no", "reason"),
        expected,
    )


@few_examples
@given(seed=st.integers())
def test_corrupted_payloads_are_fully_decoded_or_rejected(spark, seed):
    valid_payload = json.dumps(
        [
            [start, "2.5", 3, "1e0", 2.0, "10", 1, "x", 2, "", 3, "0"]
            for start in (1000, 3000)
        ]
    )
    payloads = generate_mutations(valid_payload, ' ,"[]{}\n\\0369.-+eEfx:', seed)
    polls = [
        {"poll_id": poll_id, "payload": payload}
        for poll_id, payload in enumerate(payloads)
    ]
    expected = [
        bar | poll for poll in polls for bar in parsing.klines(poll["payload"]) or []
    ]
    decoded_df = explode_klines(decode_polls(frame(spark, "kline_polls", polls)))
    assert_same_rows(
        decoded_df.select("poll_id", "ts", *series.OHLCV_COLUMNS), expected
    )


@few_examples
@given(
    texts=st.lists(
        st.text(" ,\"'\\\r\n\t\0#a\ufeff\u2028") | st.text(), min_size=150, max_size=150
    )
)
def test_csv_export_round_trips_arbitrary_text(spark, texts):
    entries = [
        {
            "symbol": symbol,
            "signal_type": "bullish",
            "price": float(i),
            "trigger_text": trigger,
        }
        for i, (symbol, trigger) in enumerate(zip(texts, reversed(texts), strict=True))
    ]
    store = Store(spark)
    export_entries(
        store,
        frame(spark, "signal_history", entries).selectExpr(
            "*", "timestamp_seconds(0) AS ts"
        ),
    )
    assert_same_rows(read_exported_entries(store).drop("ts", "ts_text"), entries)


deliveries = st.dictionaries(
    st.tuples(
        st.sampled_from("ab"),
        st.integers(-40, 40),
        st.sampled_from([0, 0, 1, 59_999_999]),
        st.integers(0, 9),
    ),
    st.sampled_from([1.0, 2.0, 3.0, math.nan]),
    min_size=120,
).map(
    lambda volumes: [
        made_up.bar(symbol, step * 173 * MINUTE_MICROS + offset, 2, 3, 1, 2, volume)
        | {"received_at": step + delay}
        for (symbol, step, offset, delay), volume in volumes.items()
    ]
)


@few_examples
@given(rows=deliveries)
def test_in_order_filter_matches_sequential_scan_in_arrival_order(spark, rows):
    assert_same_rows(
        filter_in_order_deliveries(create_bars_df(spark, rows), None),
        series.accept(rows),
    )


@few_examples
@given(rows=deliveries)
def test_series_head_and_tail_have_exact_bar_numbers(spark, rows):
    bars = [
        bar
        for group in series.compute_indicators_by_symbol(series.clean(rows)).values()
        for bar in group
    ]
    expected = [bar for bar in bars if bar.bar_no < 3 or bar.bars_after < 20]
    assert_same_rows(
        get_series_head_and_tail(create_bars_df(spark, rows), head=3, tail=20), expected
    )
