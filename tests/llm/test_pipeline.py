"""Test that each stage drops the bad documents injected for it and retains the clean ones."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows
from trendlift.sources.scratch import materialize

BANNER = "kiku kiku sha sha nato"


def test_chained_stages_drop_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {
        n: generate_text(rng, 150, ["ka", "or"][n % 2]).replace("\n", " ")
        for n in range(90)
    }
    benchmark_text = generate_text(rng, 30)
    rows = [
        (n, f"{BANNER}\n{text}", ["ka", "or"][n % 2], f"s{n % 3}")
        for n, text in clean_texts.items()
    ]
    bad_docs_by_stage = {
        "language_id": {100: None, 101: "123 456", 102: "καλημέρα σας φίλοι"},
        "line_dedup": {110: BANNER},
        "near_duplicates": {120: clean_texts[0], 121: clean_texts[2] + " mina"},
        "decontamination": {130: f"{generate_text(rng, 90)} {benchmark_text}"},
    }
    rows += [
        (n, text, None, "s0")
        for cases in bad_docs_by_stage.values()
        for n, text in cases.items()
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_dtypes, expected_ids = docs.dtypes, {row[0] for row in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, expected_ids = materialize(
            stage(spark, docs, corpus_dir)
        ), expected_ids - set(bad_docs_by_stage[name])
        assert docs.dtypes == expected_dtypes
        assert sorted(collect_rows(docs, "doc_id")) == [
            (n,) for n in sorted(expected_ids)
        ]
    assert sorted(collect_rows(docs, "doc_id", "text", "n_chars")) == [
        (n, text, len(text)) for n, text in clean_texts.items()
    ]

    mix = collect_rows(
        corpus_pipeline.run(spark, corpus_dir), "source", "doc_id", "text", "epoch"
    )
    assert len(set(mix)) == len(mix) and all(
        clean_texts[n] == text for _, n, text, _ in mix
    )
    assert Counter(row[0] for row in mix) == {"s0": 60, "s1": 25, "s2": 50}


def test_stages_preserve_schema_and_values_of_edge_case_rows(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    docs = with_conflicting_columns(
        create_corpus_df(spark, [(*row, "ka") for row in make_edge_case_rows(0)])
    )
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, corpus_dir).drop("epoch")
        assert result.dtypes == docs.dtypes
        assert (
            set()
            < set(collect_rows(result.drop("n_chars")))
            <= set(collect_rows(docs.drop("n_chars")))
        )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
