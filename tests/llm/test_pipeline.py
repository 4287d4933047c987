import os

import pytest

import corpus_pipeline
from splitline.llm import decontamination, jobs, near_duplicates, staging
from splitline.llm.corpus import read_table
from splitline.llm.workspace import Workspace
from splitline.session import SHUFFLE_CLEANUP_SETTINGS
from splitline.sources.scratch import staged
from tests.llm.support import (
    documents,
    apply_random_edits,
    to_sorted_tuples,
    generate_text,
    write_tables,
)

JOBS = [
    jobs.mix_sources,
    jobs.scan_secrets,
    jobs.identify_languages,
    jobs.apply_quality_rules,
    jobs.group_near_duplicates,
    jobs.pack_token_ids,
    jobs.classify_quality,
    jobs.remove_repeated_strings,
    jobs.format_conversations,
    jobs.format_chat_files,
    jobs.find_contamination,
    jobs.archive_pages,
    jobs.repair_conversations,
    jobs.seal_documents,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


def test_each_stage_drops_only_the_expected_rows(spark, rng, tmp_path):
    benchmark_text = generate_text(rng, 30)
    clean = [
        (n, generate_text(rng, 150), "en", f"source {n % 2}") for n in range(40)
    ] + [(None, generate_text(rng, 9000), None, None)]
    invalid = [(50, None, "en"), (51, "", "en"), (52, "12 34", None)]
    duplicates = [
        clean[0],
        (60, clean[1][1].upper(), "en"),
        (61, apply_random_edits(rng, clean[2][1], 2), None),
    ]
    contaminated = [(70, f"{generate_text(rng, 200)} {benchmark_text}", "en")]
    input_dir = write_tables(tmp_path, benchmark=[(0, benchmark_text)])

    docs_df, ids_by_stage = (
        documents(spark, [*clean, *invalid, *duplicates, *contaminated]),
        {},
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs_df = staged(stage(spark, docs_df, input_dir))
        ids_by_stage[name] = sorted((row.doc_id for row in docs_df.collect()), key=str)
        assert name == "token_ids" or docs_df.dtypes == input_dtypes

    def get_sorted_ids(*row_lists):
        return sorted((row[0] for rows in row_lists for row in rows), key=str)

    assert ids_by_stage["language_id"] == get_sorted_ids(
        clean, duplicates, contaminated
    )
    assert ids_by_stage["near_duplicates"] == get_sorted_ids(clean, contaminated)
    assert ids_by_stage["decontamination"] == get_sorted_ids(clean)
    assert all(
        ids_by_stage["source_mixing"].count(doc_id) == 2 for doc_id in range(0, 40, 2)
    )
    assert ids_by_stage["token_ids"] == ids_by_stage["source_mixing"]


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, rng, tmp_path
):
    docs_df = documents(
        spark,
        [(1, generate_text(rng, 80)), (2, "漢字"), (3, None), (4, ""), (5, "12 34")],
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path))
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [1, 2]


def test_workspace_deletes_staged_files_and_keeps_results(spark):
    with Workspace(spark) as workspace:
        staged_df = workspace.stage(spark.range(5).repartition(2))
        [staged_file, *_] = staged_df.inputFiles()
        result_df = workspace.result(staged_df)
    assert not os.path.exists(staged_file.removeprefix("file://"))
    assert result_df.count() == 5


def test_workspace_enables_shuffle_cleanup_unless_explicitly_disabled(spark):
    [config_key], default_session, configured_session = (
        SHUFFLE_CLEANUP_SETTINGS,
        spark.newSession(),
        spark.newSession(),
    )
    configured_session.conf.set(config_key, "false")
    with Workspace(default_session), Workspace(configured_session):
        assert (
            default_session.conf.get(config_key),
            configured_session.conf.get(config_key),
        ) == ("true", "false")


def test_every_stage_handles_null_duplicate_and_very_long_texts(spark, rng, tmp_path):
    long_text = generate_text(rng, 150_000)
    rows = [
        (1, long_text, "en", "a"),
        (2, None, None, None),
        (2, None, None, None),
        (3, "", "en", "a"),
    ]
    docs_df = documents(spark, rows)
    input_dir = write_tables(tmp_path, benchmark=[(0, long_text[-200:]), (1, None)])
    ids_by_stage = [
        sorted(row.doc_id for row in stage(spark, docs_df, input_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert ids_by_stage == [[1], [1, 2, 3], [2, 2, 3], [1], [1, 2, 2, 3]]


def test_interrupted_pipeline_resumes_from_last_checkpoint(
    spark, tiny_dir, out, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(decontamination, "drop_contaminated", raise_interrupted)
        corpus_pipeline.run(spark, tiny_dir, out)
    with monkeypatch.context() as patch:
        patch.setattr(near_duplicates, "drop_near_duplicates", raise_interrupted)
        resumed_rows = to_sorted_tuples(
            corpus_pipeline.run(spark, tiny_dir, out).collect()
        )
        patch.setattr(jobs, "pack_documents", raise_interrupted)
        assert (
            to_sorted_tuples(corpus_pipeline.run(spark, tiny_dir, out).collect())
            == resumed_rows
        )
    assert resumed_rows and resumed_rows == to_sorted_tuples(
        corpus_pipeline.run(spark, tiny_dir).collect()
    )


def test_checkpoints_are_reused_only_for_same_input_files_and_stage_names(
    spark, tmp_path, out
):
    def run_pipeline(min_doc_id):
        stages = [
            (f"from {n}", lambda df, n=n: df.filter(f"doc_id >= {n}"))
            for n in (1, min_doc_id)
        ]
        result_df = staging.run_stages_with_checkpoints(
            read_table(spark, str(tmp_path), "documents"), stages, out
        )
        return result_df.count(), sum(
            not name.startswith("_") for name in os.listdir(out)
        )

    write_tables(tmp_path, documents=[(n, "text") for n in range(5)])
    assert [run_pipeline(2), run_pipeline(2), run_pipeline(3)] == [
        (3, 2),
        (3, 2),
        (2, 3),
    ]
    write_tables(tmp_path, documents=[(n, "text") for n in range(9)])
    assert run_pipeline(3) == (6, 5)


def test_run_without_checkpoint_dir_keeps_at_most_two_corpus_copies(spark):
    input_files, existing_file_counts = [], []

    def track_input_files(df):
        input_files.extend(df.inputFiles()[:1])
        existing_file_counts.append(
            sum(os.path.exists(file.removeprefix("file://")) for file in input_files)
        )
        return df

    assert (
        staging.run_stages(spark.range(3), [("stage", track_input_files)] * 4).count()
        == 3
    )
    track_input_files(spark.range(1))
    assert existing_file_counts == [0, 1, 1, 1, 0]
