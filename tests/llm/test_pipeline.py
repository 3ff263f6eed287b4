from collections import Counter

import pytest

import corpus_pipeline
from starledger.llm.frames import store_result
from starledger.llm.queries import read_table
from tests.llm.support import (
    documents,
    fold_case,
    brute_force_groups,
    table_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import Crash

EXTRA_COLUMNS = "lang string, source string"


@pytest.fixture(scope="module")
def results(spark, small_folder):
    """Return the input (skewed toward one source, with edge-case rows) and each stage's output, keyed by name."""
    input_rows = table_rows(
        read_table(spark, small_folder, "documents"), "doc_id", "text", "lang"
    )
    rows = [(*row, "large" if row[0] % 5 else "small") for row in input_rows]
    english_text = " ".join(text for _, text, lang in input_rows if lang == "en")
    rows += [
        (1000, None, "en", "large"),
        (1001, "", None, None),
        (1002, "123", "en", "small"),
        rows[7],
    ]
    rows += [
        (1003, english_text, None, "large"),
        (None, english_text[:-3000:-1], "en", None),
    ]
    docs = with_conflicting_columns(documents(spark, rows, EXTRA_COLUMNS))
    dfs_by_stage = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        dfs_by_stage[name] = docs = store_result(stage(spark, docs, small_folder), name)
    return dfs_by_stage


def texts(results, stage):
    return table_rows(results[stage], "doc_id", "text")


def test_intermediate_stages_return_unmodified_input_rows(results):
    input_df, *intermediate_dfs, _ = results.values()
    for stage_df in intermediate_dfs:
        assert stage_df.dtypes == input_df.dtypes
        assert set(table_rows(stage_df)) <= set(table_rows(input_df))


def test_language_filter_drops_texts_without_letters_and_keeps_prose(results):
    retained_ids = {doc_id for doc_id, _ in texts(results, "language_id")}
    assert 1003 in retained_ids and not retained_ids & {1000, 1001, 1002}
    assert len(retained_ids) > 0.95 * results["input"].count()


def test_exact_dedup_removes_duplicate_texts(results):
    before, after = (
        [fold_case(text) for _, text in texts(results, name)]
        for name in ("language_id", "exact_dedup")
    )
    assert sorted(after) == sorted(set(before)) != sorted(before)


def test_keeps_first_document_per_near_duplicate_group(results):
    groups = brute_force_groups(texts(results, "exact_dedup"))
    canonical_ids = [
        doc_id for doc_id, _, canonical_id, _ in groups if doc_id == canonical_id
    ]
    assert [doc_id for doc_id, _ in texts(results, "jaccard_join")] == canonical_ids
    assert len(canonical_ids) < len(groups)


def test_temperature_mix_downsamples_large_source_and_upsamples_small_source(results):
    def count_words_by_source(stage):
        word_counts = Counter()
        for source, text in table_rows(results[stage], "source", "text"):
            word_counts[source] += len(split_on_whitespace(text))
        return word_counts

    before = count_words_by_source("jaccard_join")
    after = count_words_by_source("temperature_mix")
    assert after["large"] < before["large"] and after["small"] > before["small"]


def test_all_sampled_rows_are_encoded_losslessly(results):
    encoded = table_rows(results["sampled_pieces"], "doc_id", "lossless")
    assert encoded == [
        (doc_id, True) for doc_id, _ in texts(results, "temperature_mix")
    ]


def test_empty_table(spark, tmp_path):
    documents(spark, [], EXTRA_COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_resume_skips_completed_stages_unless_input_changed(
    spark, tmp_path, monkeypatch, capsys
):
    started_stages = []

    def make_filter_stage(doc_id):
        def run_stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            if started_stages == [1, 2]:
                raise Crash
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", run_stage

    def resume_and_collect_ids():
        corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out", "--resume"])
        return table_rows(
            spark.read.parquet(capsys.readouterr().out.split()[-1]), "doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(1), make_filter_stage(2)]
    )
    documents(spark, [(1, "one"), (2, "two"), (3, "three")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(Crash):
        resume_and_collect_ids()
    assert resume_and_collect_ids() == [(3,)] and started_stages == [1, 2, 2]
    documents(spark, [(4, "four")]).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert resume_and_collect_ids() == [(3,), (4,)] and started_stages == [
        1,
        2,
        2,
        1,
        2,
    ]
