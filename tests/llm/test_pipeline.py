"""End-to-end pipeline tests on a synthetic corpus with documents for each filter stage to remove."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyfolio.llm.corpus import read_corpus_table
from tallyfolio.sources.readers import table_path
from tallyfolio.storage.scratch import materialize
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "n_chars": pa.int64(),
            "score": pa.string(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


@pytest.fixture
def corpus(tmp_path):
    def write_corpus(**rows_by_table: list[tuple]) -> str:
        for name, schema in SCHEMAS.items():
            records = [
                dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), table_path(str(tmp_path), name)
            )
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_expected_documents(spark, corpus):
    item = generate_text(500, 25)
    footer = generate_text(501, 8)
    texts = {n: f"{generate_text(n, 60)}\n{footer}" for n in range(30)}
    toxic_texts = {n: f"nitwit {generate_text(n, 60)} blockhead" for n in range(30, 60)}
    # Same words with different line breaks: no line is a duplicate, but all shingles match.
    rewrapped_text = "\n".join(
        generate_text(7, 60).rsplit(" ", 30)[:1]
        + [" ".join(generate_text(7, 60).split()[30:])]
    )
    texts |= toxic_texts | {
        60: texts[5],
        61: rewrapped_text,
        62: f"{generate_text(62, 90)} {item}",
        63: None,
        64: "",
    }
    texts[None] = texts[6]
    data_dir = corpus(
        documents=[
            (doc_id, text, text and len(text) or 0, "extra")
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id in toxic_texts)) for doc_id in range(55)],
        benchmark=[(0, item)],
    )
    removed_ids_by_stage = {
        "toxicity": set(toxic_texts),
        "line_dedup": {60},
        "simhash_near_dedup": {61, 64},
        "decontamination": {62},
    }
    docs_df, expected_ids = read_corpus_table(spark, data_dir, "documents"), set(texts)
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df, expected_ids = (
            materialize(stage(spark, docs_df, data_dir)),
            expected_ids - removed_ids_by_stage[name],
        )
        assert docs_df.columns == SCHEMAS["documents"].names
        assert {
            row[0] for row in collect_sorted_rows(docs_df, "doc_id")
        } == expected_ids
    assert collect_sorted_rows(
        docs_df.filter("doc_id < 2"), "doc_id", "text", "n_chars"
    ) == [
        (0, texts[0], len(texts[0])),
        (1, generate_text(1, 60), len(generate_text(1, 60))),
    ]
    assert {
        piece.doc_id for piece in packing_stage(spark, docs_df, data_dir).collect()
    } == expected_ids


def test_empty_corpus_produces_no_pieces(spark, corpus):
    pieces_df = corpus_pipeline.run(spark, corpus())
    assert pieces_df.isEmpty() and pieces_df.columns[:3] == [
        "doc_id",
        "start",
        "length",
    ]
