"""End-to-end tests for the corpus jobs and pipeline."""

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from wickline import llm
from wickline.jobs import all_jobs
from wickline.llm import queries, queries_sql
from wickline.llm.tokens import read_vocabulary
from wickline.sources.scratch import stage

SQL = {
    "exact_duplicates": queries_sql.EXACT_DUPLICATES_SQL,
    "repeated_words": queries_sql.REPEATED_WORDS_SQL,
    "repeated_bytes": queries_sql.REPEATED_BYTES_SQL,
    "url_verdicts": queries_sql.URL_VERDICTS_SQL,
}
QUERIES_NEEDING_MORE_ROWS = ("toxicity_scores", "secret_spans", "pipeline")


@pytest.fixture(scope="module")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="module")
def database(small_dir):
    connection = duckdb.connect()
    for table in ("documents", "pages", "embeddings"):
        connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
    return connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(
        database.sql(
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
        ).fetchall()
    )


@pytest.fixture(scope="module")
def stage_outputs(pool, spark, docs, no_docs, sample_dir):
    def run_stages(docs):
        return [
            (docs := stage(stage_fn(spark, docs, sample_dir))).collect()
            for _, stage_fn in corpus_pipeline.STAGES
        ]

    inputs = {
        "sample": queries.read_table(spark, sample_dir, "documents"),
        "odd": docs,
        "none": no_docs,
    }
    return {name: pool.submit(run_stages, docs) for name, docs in inputs.items()}


@pytest.fixture(scope="module")
def result(stage_outputs, start, spark, small_dir, sample_dir):
    jobs = all_jobs([llm]) | {"pipeline": corpus_pipeline.run}
    data_dirs = dict.fromkeys(jobs, small_dir) | dict.fromkeys(
        QUERIES_NEEDING_MORE_ROWS, sample_dir
    )
    return start(
        **{
            name: lambda name=name: jobs[name](spark, data_dirs[name])
            for name in reversed(jobs)
        }
    )


@pytest.mark.parametrize("name", SQL)
def test_job_matches_reference_sql(result, database, name):
    expected = database.sql(SQL[name])
    assert list(result(name)[0].asDict()) == expected.columns
    assert Counter(map(tuple, result(name))) == Counter(expected.fetchall())


def test_embedding_duplicates_returns_one_row_per_vector(result, database):
    ids = database.sql("SELECT vec_id FROM embeddings ORDER BY vec_id").fetchall()
    assert sorted(row[:1] for row in result("embedding_duplicates")) == ids


def test_chunk_checksums(result, texts):
    tokenizer = Tokenizer.from_str(read_vocabulary().definition)
    ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    assert sum(chunk.length for chunk in result("packed_pieces")) == sum(
        map(len, ids.values())
    )
    for chunk in result("packed_pieces"):
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(ids[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        )


def test_source_mix_preserves_total_word_count(result, texts):
    total_words = sum(len(brute_force.WORD.findall(text)) for text in texts.values())
    assert sum(row.taken for row in result("source_mix")) == pytest.approx(
        total_words, rel=0.02
    )


def test_secret_digests(result, sample_dir):
    texts = dict(
        duckdb.sql(
            f"SELECT doc_id, coalesce(text, '') FROM '{sample_dir}/documents.parquet'"
        ).fetchall()
    )
    assert len(result("secret_spans")) == len(texts) and any(
        row.spans for row in result("secret_spans")
    )
    for row in result("secret_spans"):
        spans = brute_force.find_base_secrets(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_simhash_fingerprints_are_hex_encoded(result, texts):
    fingerprints, components = brute_force.simhash_components(list(texts.items()))
    expected = list(
        zip(texts, (f"{fingerprint:016x}" for fingerprint in fingerprints), components)
    )
    assert sorted(map(tuple, result("simhash_duplicates"))) == expected


def test_toxicity_on_held_out_labels(result, sample_dir):
    labels = dict(
        duckdb.sql(
            f"SELECT doc_id, toxic FROM '{sample_dir}/labels.parquet'"
        ).fetchall()
    )
    scores = result("toxicity_scores")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    positive_rates = [
        np.mean(
            [r.predicted for r in scores if r.held_out and labels.get(r.doc_id) == y]
        )
        for y in (0, 1)
    ]
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.7


def test_held_out_labels_do_not_leak_into_training(pool, spark, sample_dir):
    docs, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    )
    model, flipped_model = pool.map(
        queries.toxicity_model, [docs, docs], [labels_df, flipped_df]
    )
    assert (model.dictionaries, model.base, *model.weights) == (
        flipped_model.dictionaries,
        flipped_model.base,
        *flipped_model.weights,
    )


def test_url_filter_avoids_python_udfs_and_prunes_columns(spark, small_dir, capsys):
    queries.url_verdicts(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow", "html"))


@pytest.mark.parametrize("case", ["sample", "odd"])
def test_each_stage_consumes_previous_stage_output(stage_outputs, case):
    filtered, exact_deduped, near_deduped, mixed, chunks = stage_outputs[case].result()
    assert set(mixed) <= set(near_deduped) <= set(exact_deduped) < set(filtered)
    assert Counter(
        brute_force.normalize_text(row.text) for row in exact_deduped
    ) == Counter({brute_force.normalize_text(row.text) for row in filtered})
    components = brute_force.simhash_components(exact_deduped)[1]
    assert set(near_deduped) == {
        row for row, min_id in zip(exact_deduped, components) if row.doc_id == min_id
    }
    assert len(near_deduped) < len(exact_deduped) or case == "sample"
    assert set(Counter(mixed).values()) <= {1, 2, 3} and len(set(mixed)) < len(mixed)
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_pipeline_matches_stage_by_stage_execution(result, stage_outputs):
    filtered, *_, chunks = stage_outputs["sample"].result()
    assert {row.doc_id for row in filtered} == {
        row.doc_id for row in result("toxicity_scores") if not row.predicted
    }
    assert Counter(result("pipeline")) == Counter(chunks)


def test_pipeline_handles_empty_input(stage_outputs):
    assert stage_outputs["none"].result() == [[]] * 5


def test_pipeline_limits_arrow_batch_size(spark, no_docs, settings):
    settings("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    corpus_pipeline.packing(spark, no_docs, "")
    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "repeat(' word', 1000) AS text"
    )
    first_rows_df = texts_df.mapInArrow(
        lambda batches: (batch.slice(0, 1) for batch in batches), texts_df.schema
    )
    assert len(first_rows_df.collect()) == 3
