"""Tests for the named queries and the pipeline, using the sample corpus and small synthetic ones."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from railtally.llm import queries
from railtally.statements import statement
from tests.comparing import assert_same_rows, open_archive
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
    table,
    with_conflicting_columns,
)

SQL_BACKED_QUERIES = ("near_duplicate_classes", "benchmark_overlap", "archived_pages")

# Expected schema prefixes for the remaining queries.
EXPECTED_SCHEMAS = {
    "balanced_shards": "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    "quality_outliers": "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    "main_texts": "page_id:bigint,url:string,text:string,n_chars:bigint",
    "repeated_passages": "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,"
    "kept_sha256:string",
    "secret_spans": "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,"
    "base_sha256:string,spans:string",
    "quality_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "packed_pieces": "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
    "sequence_id:bigint,offset:bigint",
}


@pytest.fixture(scope="module")
def answers(spark, sample_archive):
    """Run every query on the sample corpus. Small jobs are latency-bound, so run them concurrently."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(getattr(queries, name), spark, sample_archive)
            for name in (*SQL_BACKED_QUERIES, *EXPECTED_SCHEMAS)
        }


@pytest.mark.parametrize("name", SQL_BACKED_QUERIES)
def test_query_matches_reference_sql(answers, sample_archive, name):
    expected = open_archive(sample_archive).sql(statement(name)).to_arrow_table()
    assert_same_rows(answers[name].result(), expected)


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_has_expected_schema_and_covers_every_input_row(
    spark, answers, sample_archive, name
):
    result = answers[name].result()
    source_name = "pages" if "url" in result.columns else "documents"
    source = queries.read_table(spark, sample_archive, source_name)
    assert result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[name]}")
    assert result.select(result.columns[0]).distinct().count() == source.count()


def test_rules_and_classifier_agree_with_labels(spark, answers, sample_archive):
    labels = queries.read_table(spark, sample_archive, "labels")
    rules_df = answers["quality_outliers"].result().filter("NOT base_failed")
    classifier_df = answers["quality_scores"].result().filter("held_out")
    for predictions, passed in (
        (rules_df, F.col("kept").cast("int")),
        (classifier_df, F.col("predicted")),
    ):
        pass_rates_df = (
            predictions.join(labels, "doc_id").groupBy("quality").agg(F.avg(passed))
        )
        pass_rates = dict(pass_rates_df.collect())
        assert pass_rates[0] <= 0.1 and pass_rates[1] >= 0.98


def write_tables(spark, folder, docs, items):
    docs.write.parquet(str(folder / "documents.parquet"))
    benchmark = table(spark, items, "item_id long, text string")
    benchmark.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    texts = dict(enumerate(generate_prose(rng, 200) for _ in range(40)))
    benchmark_text = generate_prose(rng, 30)
    # The corrupted text and the password are synthetic test data.
    texts |= {
        40: texts[0].replace(" ", " | "),
        41: texts[1],
        42: replace_random_words(rng, texts[2], 2),
    }
    texts |= {
        43: f"{generate_prose(rng, 200)} {benchmark_text}",
        44: f"{generate_prose(rng, 200)} password=hunter22",
    }
    texts |= {
        45: generate_prose(rng, 30_000),
        None: generate_prose(rng, 200),
        **dict(enumerate(EDGE_CASE_TEXTS, 50)),
    }
    docs = documents(spark, [*texts.values(), texts[3]], [*texts, 3], None, None)
    folder = write_tables(
        spark, tmp_path, with_conflicting_columns(docs), [(1, benchmark_text)]
    )

    docs = queries.read_table(spark, folder, "documents")
    expected_ids = set(texts)
    expected_dtypes = docs.dtypes
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        cleaning_stages, [{40, *range(50, 56)}, {41, 42}, {43}, set()]
    ):
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs, expected_ids = (
            spark.read.parquet(str(tmp_path / name)),
            expected_ids - dropped_ids,
        )
        assert {
            row.doc_id for row in docs.collect()
        } == expected_ids and docs.dtypes == expected_dtypes

    texts[44] = texts[44].replace("hunter22", "[REDACTED]")
    assert docs.count() == len(expected_ids)
    assert all(row.text == texts[row.doc_id] for row in docs.collect())
    assert docs.filter(F.col("n_chars") != F.length("text")).isEmpty()
    assert {row.doc_id for row in pack(spark, docs, folder).collect()} == expected_ids


def test_pipeline_handles_empty_tables(spark, tmp_path):
    packed = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []), [])
    )
    assert (
        packed.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS['packed_pieces']}>"
    )
    assert packed.collect() == []
