"""Small test corpora with edge cases. All texts, credentials and addresses are synthetic."""

import random
from functools import cache

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """row digest possible_hit key variant data size lot source_key copies chance target score bucket before
    block spans start length offset node id signature fold toxic page host path rule verdict odd.name""".split()
INSULTS = ["grobwit", "snarfle", "dunderclod", "vexmuck", "plonkard", "zib"]

_SYLLABLES = "ka lo mi ne su ta ri vo ñe zü qua éo sch un".split()


@cache
def _vocabulary():
    rng = random.Random(0)
    return list(
        dict.fromkeys(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(6000)
        )
    )


def words(rng, num_words):
    return [
        _vocabulary()[int(len(_vocabulary()) * rng.random() ** 3)]
        for _ in range(num_words)
    ]


def generate_text(rng, num_words):
    return " ".join(words(rng, num_words))


def mutate_text(rng, text, num_edits):
    tokens = text.split(" ")
    for word in words(rng, num_edits):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def generate_toxic_text(rng, num_words, num_insults):
    tokens = words(rng, num_words)
    for insult in rng.choices(INSULTS, k=num_insults):
        tokens.insert(
            rng.randint(0, num_words),
            rng.choice([insult, insult.title(), insult + "!"]),
        )
    return " ".join(tokens)


@cache
def documents():
    """Generate (doc_id, text, source) rows with exact duplicates, near-duplicates, shared passages and edge cases."""
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.choice([1, 2, 3, 12, 13, 14, 40, 150, 400]))
        for _ in range(160)
    ]
    passage = generate_text(rng, 60)
    base_text = generate_text(rng, 500)
    long_text = generate_text(rng, 40_000)
    texts += [
        f"{generate_text(rng, 30)}\n{passage}\n{generate_text(rng, 5)}"
        for _ in range(40)
    ]
    texts += [mutate_text(rng, base_text, rng.randint(1, 3)) for _ in range(120)]
    texts += (
        [passage] * 300
        + rng.choices(texts, k=30)
        + [long_text, mutate_text(rng, long_text, 25)]
    )
    texts += [
        passage.replace(" ", " \t\r\n"),
        f" {passage}",
        passage.upper(),
        passage.replace(" ", "\xa0"),
    ]
    texts += [None, None, "", " ", "\n\x0b\x0c"]
    texts += ["a" * 3000, "a" * 70, "ab " * 900, "ab " * 20, "\0" * 60, "x" + "\0" * 50]
    texts += [
        "😀" * 40,
        "é" + "😀" * 13,
        "<|endoftext|>  it's\n\n <|endoftext|>",
        f"{passage} {passage}",
    ]
    rng.shuffle(texts)
    sources = ["hot"] * 5 + ["", "Zed", "null", "é", "😀", "\uffff", None]
    rows = [(7 * i - 50, text, rng.choice(sources)) for i, text in enumerate(texts)]
    rows += [
        (2**63 - 1, base_text, "tiny"),
        (-(2**63), generate_text(rng, 20), "hot"),
        (3, None, "wordless"),
    ]
    shared_text = generate_text(rng, 80)
    id_edge_cases = [
        (None, passage, "hot"),
        (None, generate_text(rng, 30), None),
        (1, shared_text, ""),
        (1, f"so {shared_text}", ""),
    ]
    return rows + rows[:5] + id_edge_cases


def frame(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS:
        if name not in schema.names:
            table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(3)
