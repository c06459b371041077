from pathlib import Path

from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm.queries import word_tokenizer_file
from starloom.session import create_local_dataframe
from starloom.sources.scratch import materialize
from tests.llm.support import by_id, random_text, random_words

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string"
)
FOOTER = "All rights reserved by nobody."
QUESTION = random_text(900, 13)


def snapshot(spark, snapshot_dir, texts, labels):
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0, "other")
        for doc_id, text in texts
    ]
    create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{snapshot_dir}/documents.parquet"
    )
    create_local_dataframe(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{snapshot_dir}/labels.parquet")
    create_local_dataframe(
        spark, [(0, QUESTION)], "item_id long, text string"
    ).write.parquet(f"{snapshot_dir}/benchmark.parquet")
    return str(snapshot_dir)


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, tmp_path
):
    texts = {doc_id: random_text(doc_id, 150) for doc_id in range(40)}
    texts |= {
        40: f"{random_text(40, 100)}\n{FOOTER}",
        41: f"{FOOTER}\n{random_text(41, 100)}",
        42: texts[0] + " more",
        43: texts[1],
        44: f"{random_text(44, 50)} {QUESTION}",
        45: f"{random_text(45, 400)} {QUESTION}",
        46: None,
        47: "",
    }
    texts |= {
        doc_id: "!! ".join(random_words(doc_id, 300)).upper()
        for doc_id in range(48, 60)
    }
    labels = [(doc_id, int(doc_id < 48), 0) for doc_id in range(0, 60, 2)]
    snapshot_dir = snapshot(
        spark,
        tmp_path,
        [*texts.items(), (2, texts[2]), (None, "a row without an id")],
        labels,
    )
    expected_changes = [
        (range(48, 60), {}),
        ([], {41: random_text(41, 100), 43: ""}),
        ([42], {}),
        ([44], {45: f"{random_text(45, 400)} "}),
    ]

    source = docs = spark.read.parquet(f"{snapshot_dir}/documents.parquet")
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs = materialize(stage(spark, docs, snapshot_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | updated_texts
        assert docs.dtypes == source.dtypes and docs.count() == len(texts) + 1
        assert {doc_id: row.text for doc_id, row in by_id(docs).items()} == texts
        assert docs.filter("n_chars != length(text)").isEmpty()

    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    encoded = by_id(corpus_pipeline.STAGES[-1][1](spark, docs, snapshot_dir))
    expected = {
        doc_id: tokenizer.encode(text or "").ids for doc_id, text in texts.items()
    }
    assert {doc_id: row.ids for doc_id, row in encoded.items()} == expected


def test_empty_corpus_yields_no_tokens_and_leaves_no_intermediate_files(
    spark, tmp_path
):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "starloom")
    existing_paths = set(scratch_dir.glob("*"))
    assert corpus_pipeline.run(spark, snapshot(spark, tmp_path, [], [])).count() == 0
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1
