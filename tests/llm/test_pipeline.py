from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from driftscope.llm import queries
from tests.llm.made_up import read_rows


def test_each_stage_processes_previous_stage_output(spark, odd, tmp_path):
    chunks = corpus_pipeline.run(spark, odd, str(tmp_path)).collect()
    columns = list(read_rows(odd, "documents")[0])
    outputs = {}
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/pipeline/{stage_name}")
        assert stage_df.columns == columns
        outputs[stage_name] = {row.doc_id: row for row in stage_df.collect()}

    non_alpha = {0, 1, 2, 3, 4, 5, 21}
    duplicates = {11, 13, None}
    contaminated = {15, 16}
    clean = set(range(23, 83))
    assert (
        not non_alpha & outputs["language_id"].keys()
        and duplicates | contaminated <= outputs["language_id"].keys()
    )
    assert outputs["language_id"].keys() - outputs["near_dedup"].keys() == duplicates
    assert (
        not contaminated & outputs["decontamination"].keys()
        and clean | {10, 14} <= outputs["decontamination"].keys()
    )
    redacted_rows = [
        row
        for doc_id, row in outputs["pii"].items()
        if row != outputs["decontamination"][doc_id]
    ]
    assert [row.doc_id for row in redacted_rows] == [18]
    assert (
        "[EMAIL] or [PHONE],\nhost [IP] not 192.0.2.256; card [CARD]"
        in redacted_rows[0].text
    )
    assert redacted_rows[0].n_chars == len(redacted_rows[0].text)
    assert (
        {chunk.doc_id for chunk in chunks}
        == outputs["pii"].keys()
        == outputs["decontamination"].keys()
    )


def test_jobs_return_empty_results_for_empty_tables(spark, empty):
    jobs = [
        corpus_pipeline.run,
        queries.language_report,
        queries.contamination_report,
        queries.token_counts,
        queries.packing_plan,
        queries.archive_round_trip,
        queries.pseudo_likelihoods,
        lambda spark, input_dir: queries.chat_round_trip(
            queries.read_input(spark, input_dir, "conversations")
        ),
        queries.personal_data_report,
        queries.near_duplicate_classes,
        queries.nearest_embeddings,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(lambda job: job(spark, empty).collect(), jobs)) == [
            []
        ] * len(jobs)
