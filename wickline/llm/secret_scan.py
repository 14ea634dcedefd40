"""Scan text for credentials using a single deterministic finite automaton (DFA) for all rules.

The combined DFA makes one reverse pass over each text to mark every byte where a match for any rule starts.
Only the few leftmost matches are then scanned forward to find their end offsets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.llm.automata import SEPARATOR, Automaton, compile_automaton
from wickline.llm.texts import encode_documents, split_batches_by_size
from wickline.session import ensure_parallelism

_MAX_BATCH_BYTES = 1 << 20
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. A ``pattern`` match consumes its text, but is reported only if it also matches ``confirm``."""

    kind: str
    pattern: str
    confirm: str | None = None


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""

BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN + "+", _ASSIGNMENT_PATTERN + "{6,}"),
    SecretRule("access", "AKIA[A-Z0-9]+", "[A-Z0-9]{20,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Well-known key and token formats that can be detected without a preceding keyword.
KNOWN_FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host_token", "gh[pousr]_[A-Za-z0-9]+", "[A-Za-z0-9_]{40,}"),
    SecretRule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", "[A-Za-z0-9-]{15,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    SecretRule("url_password", "://[A-Za-z0-9_.-]+:[A-Za-z0-9_.%+-]+@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + KNOWN_FORMAT_RULES
) -> DataFrame:
    """Return doc_id and ``secrets`` for each input row: a list of (kind, start, end) sorted by start, then rule.

    Each rule yields non-overlapping, leftmost-longest matches; matches from different rules may overlap.
    Offsets are in code points, with an exclusive end. Null or empty text has no matches. Duplicate rows and null IDs
    are processed normally; other columns are ignored.
    """
    kinds = [rule.kind for rule in rules]
    reverse_dfa = compile_automaton(
        [rule.pattern for rule in rules], search_backwards=True
    )
    matchers = [
        compile_automaton([rule.pattern, rule.confirm or rule.pattern])
        for rule in rules
    ]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data", _MAX_BATCH_BYTES):
            texts = batch["data"].to_pylist()
            matches = _matches_by_text(texts, reverse_dfa, matchers)
            secrets = [
                _matches_to_spans(text, hits, kinds) if hits else []
                for text, hits in zip(texts, matches)
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "secrets": pa.array(secrets, _SPANS_TYPE)}
            )

    texts = ensure_parallelism(
        encode_documents(docs).select("doc_id", "data"), "doc_id"
    )
    return texts.mapInArrow(
        scan_batches,
        "doc_id long, secrets array<struct<kind: string, start: long, end: long>>",
    )


def _matches_by_text(
    texts: list[bytes], reverse_dfa: Automaton, matchers: Sequence[Automaton]
) -> list[list[tuple]]:
    """Return each text's confirmed matches as (start, rule index, end), using byte offsets."""
    data = SEPARATOR.join(texts) + SEPARATOR
    offsets = np.cumsum([0] + [len(text) + 1 for text in texts])
    states = reverse_dfa.states_after(np.frombuffer(data, np.uint8)[::-1])[::-1]
    hits = np.flatnonzero((reverse_dfa.accepts != 0)[states])
    matches: list[list[tuple]] = [[] for _ in texts]
    for rule_idx, matcher in enumerate(matchers):
        starts = hits[reverse_dfa.accepts[states[hits]] >> rule_idx & 1 == 1]
        while len(starts):
            end, accept_mask = matcher.longest_match(data, starts[0])
            if accept_mask & 2:
                text_idx = np.searchsorted(offsets, starts[0], "right") - 1
                matches[text_idx].append(
                    (starts[0] - offsets[text_idx], rule_idx, end - offsets[text_idx])
                )
            starts = starts[np.searchsorted(starts, end) :]
    return matches


def _matches_to_spans(
    text: bytes, matches: list[tuple], kinds: Sequence[str]
) -> list[tuple]:
    """Convert byte-offset matches to sorted (kind, start, end) spans with code point offsets."""
    char_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return [
        (kinds[rule], *np.searchsorted(char_starts, [start, end]).tolist())
        for start, rule, end in sorted(matches)
    ]
