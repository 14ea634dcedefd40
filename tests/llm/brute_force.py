"""Brute-force reference implementations of the corpus operators."""

import itertools
import re
from collections import defaultdict
from fractions import Fraction

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest(ids):
    return min((row_id for row_id in ids if row_id is not None), default=None)


def normalize_text(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, root_by_node = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in root_by_node:
                root_by_node[node] = start
                stack.extend(neighbours[node])
    return root_by_node


def component_ids(ids, edges):
    """Return the smallest ID in each row's connected component. Edges are pairs of row indices."""
    root_by_row = roots(range(len(ids)), edges)
    ids_by_root = defaultdict(list)
    for row_idx, root in root_by_row.items():
        ids_by_root[root].append(ids[row_idx])
    return [smallest(ids_by_root[root_by_row[row_idx]]) for row_idx in range(len(ids))]


def simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def simhash_components(rows):
    hashes = [simhash(row[1]) for row in rows]
    edges = [
        (i, j)
        for i, j in itertools.combinations(range(len(rows)), 2)
        if (hashes[i] ^ hashes[j]).bit_count() <= 2
    ]
    return hashes, component_ids([row[0] for row in rows], edges)


def remove_repeated_spans(rows, window_size):
    """Yield (doc_id, removed spans, remaining tokens) for each (doc_id, tokens) row."""
    min_doc_ids = {}
    for doc_id, tokens in rows:
        for start in range(len(tokens) - window_size + 1) if doc_id is not None else ():
            window = tokens[start : start + window_size]
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, tokens in rows:
        removed = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1) if doc_id is not None else ():
            if min_doc_ids[tokens[start : start + window_size]] < doc_id:
                removed[start : start + window_size] = [True] * window_size
        spans = [match.span() for match in re.finditer(b"\x01+", bytes(removed))]
        yield doc_id, spans, [
            token for token, is_removed in zip(tokens, removed) if not is_removed
        ]


def compute_source_targets(source_sizes, weights=(5, 2, 1), max_copies=3):
    sources = sorted(source_sizes, key=lambda name: (name is None, name))
    source_weights, capped_targets = dict(zip(sources, itertools.cycle(weights))), {}
    while True:
        uncapped = [name for name in sources if name not in capped_targets]
        budget = sum(source_sizes.values()) - sum(capped_targets.values())
        targets = {
            name: Fraction(
                budget * source_weights[name], sum(map(source_weights.get, uncapped))
            )
            for name in uncapped
        }
        limits = {name: max_copies * source_sizes[name] for name in uncapped}
        newly_capped = {
            name: limit for name, limit in limits.items() if targets[name] > limit
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def shortest_pack_first(lengths, limit):
    """Return pack sizes after adding each length, longest first, to the shortest pack if it fits or else a new one."""
    packs = []
    for length in sorted(lengths, reverse=True):
        packs = sorted(
            [packs[0] + length, *packs[1:]]
            if packs and packs[0] + length <= limit
            else [length, *packs]
        )
    return packs


def find_base_secrets(text):
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def url_verdict(url, rules):
    _, has_scheme, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest if has_scheme else "")[0].partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict
