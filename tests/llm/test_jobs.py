"""End-to-end tests for the corpus jobs and pipeline, run against directories of Parquet tables."""

import hashlib
import os
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetgauge.llm import jobs
from fleetgauge.llm.storage import keeps_only_result, materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    document,
    make_documents_df,
    sort_rows,
    make_documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

JOBS = [
    jobs.pack_sequences,
    jobs.scan_secrets,
    jobs.scan_personal_data,
    jobs.group_similar_documents,
    jobs.extract_articles,
    jobs.apply_quality_rules,
    jobs.shard_documents,
    jobs.find_exact_copies,
    jobs.mix_languages,
    jobs.score_quality,
    jobs.encode_and_decode,
    corpus_pipeline.run,
]


def write_tables(output_dir: Path, documents: list[dict], labels: list[dict]) -> str:
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "labels": (
            labels,
            pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())]),
        ),
        "pages": (
            [],
            pa.schema(
                [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
            ),
        ),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, [], [])).count() == 0


def test_span_reports_count_and_hash_base_spans(spark, tmp_path):
    # The credentials and addresses are synthetic.
    texts = ["user=maria token=0123456789abcdef", "192.0.2.1 jo@example.com"]
    data_dir = write_tables(tmp_path, make_documents(texts), [])

    def hash_spans(spans: str) -> str:
        return hashlib.sha256(spans.encode()).hexdigest()

    secret_spans = "assign:11:33,hex:17:33"
    assert sorted(map(tuple, jobs.scan_secrets(spark, data_dir).collect())) == [
        (0, 1, 0, 1, hash_spans(secret_spans), f"account:5:10,{secret_spans}"),
        (1, 0, 0, 0, hash_spans(""), ""),
    ]
    pii_spans = "email:10:24,ip:0:9"
    assert tuple(
        jobs.scan_personal_data(spark, data_dir).filter("doc_id = 1").first()
    ) == ((1, 1, 1, 0, 0, hash_spans(pii_spans), pii_spans))


def test_exact_duplicates_match_brute_force(spark, small_data):
    groups = defaultdict(list)
    for doc_id, text in collect_sorted_rows(
        jobs.read(spark, small_data), "doc_id", "text"
    ):
        groups[b"".join(text.encode().split())].append((-len(text), doc_id))
    expected = [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(normalized_text).hexdigest(),
        )
        for normalized_text, group in groups.items()
        for _, doc_id in group
    ]
    assert len(groups) < len(expected) and collect_sorted_rows(
        jobs.find_exact_copies(spark, small_data), "*"
    ) == sort_rows(expected)


def test_pipeline_packs_token_ids_of_retained_documents(spark, small_data):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    texts = dict(collect_sorted_rows(jobs.read(spark, small_data), "doc_id", "text"))
    chunks = corpus_pipeline.run(spark, small_data).collect()
    retained_texts = {chunk.doc_id: texts[chunk.doc_id] for chunk in chunks}
    assert (
        len(texts) / 2
        < len(retained_texts)
        == len(set(retained_texts.values()))
        < 0.85 * len(texts)
    )
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in retained_texts.items()
    }
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    for chunk in chunks:
        chunk_token_ids = token_ids[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(
            struct.pack(f"<{chunk.length}I", *chunk_token_ids)
        )


def test_each_stage_takes_effect_and_preserves_columns(spark, tmp_path):
    clean_rows = [
        document(
            n, generate_text(n, 100, "w" if n < 80 else "zu"), "en" if n < 80 else "de"
        )
        for n in range(90)
    ]
    low_quality_rows = [
        document(100 + n, generate_text(100 + n, 100).replace(" ", "### "))
        for n in range(40)
    ]
    duplicate_rows = [
        document(200, generate_text(1, 100).replace(" ", "", 1)),
        document(201, generate_text(2, 100) + " and more"),
    ]
    labels = [
        {"doc_id": row["doc_id"], "quality": int(row in clean_rows)}
        for row in (*clean_rows, *low_quality_rows)
    ]
    data_dir = write_tables(tmp_path, [], labels)

    docs, ids_by_stage = (
        make_documents_df(
            spark,
            [*clean_rows, *low_quality_rows, *duplicate_rows, *make_edge_case_rows()],
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == [*DOCUMENTS_SCHEMA.names, *CONFLICTING_COLUMNS]
        ids_by_stage.append(
            {row.doc_id for row in docs.filter("doc_id >= 0").collect()}
        )
    assert ids_by_stage[:3] == [
        {*range(90), 200, 201},
        {*range(90), 201},
        set(range(90)),
    ]
    assert (
        ids_by_stage[3] < ids_by_stage[2]
        and len(ids_by_stage[3] & set(range(80, 90))) >= 8
    )

    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert chunks_df.filter("start = 0").count() == docs.count()


def test_operator_cleans_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    result_df = keeps_only_result(
        lambda docs: materialize(docs).union(materialize(docs))
    )(spark.range(3))
    assert (
        result_df.count() == 6
        and len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    )
