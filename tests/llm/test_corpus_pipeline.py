import random
from pathlib import Path

import corpus_pipeline
from cdcflow.llm.blocks import Interim
from cdcflow.session import session_settings, get_shared_folder
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_edge_case_rows,
    generate_prose,
)


def test_each_stage_produces_expected_output(spark, root):
    rng = random.Random(11)
    question = generate_prose(rng, 30)
    footer = "Subscribe to our made-up newsletter."
    rows = [
        (n, generate_prose(rng, 250) + f"\n{footer}" * (n % 2), "en", "site")
        for n in range(60)
    ]
    rows += [
        (100, rows[0][1], "en", "mirror"),
        (101, apply_random_edits(rng, rows[2][1], 2), "en", "mirror"),
    ]
    rows += [
        (
            102,
            f"{generate_prose(rng, 100)} {question} {generate_prose(rng, 100)}",
            "en",
            "site",
        )
    ]
    rows += [
        (103, " | ".join(f"cell{n}" for n in range(200)), "en", "site"),
        *generate_edge_case_rows(rng),
    ]
    rows += [
        (1000 + n, apply_random_edits(rng, rows[4][1], 2), "en", "site")
        for n in range(29)
    ]
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        f"{root}/benchmark.parquet"
    )

    docs_df = documents(spark, rows)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = Interim(stage(spark, docs_df, root)).rows
        assert name == "bpe" or result_df.dtypes == docs_df.dtypes
        docs_df, rows_by_stage[name] = result_df, result_df.collect()
    ids_by_stage = {
        name: [row.doc_id for row in stage_rows if row.doc_id in range(200)]
        for name, stage_rows in rows_by_stage.items()
    }
    assert [
        sorted(set(doc_ids) - set(range(60))) for doc_ids in ids_by_stage.values()
    ] == [[100, 101, 102]] * 2 + [[102], [], []]
    assert sorted(ids_by_stage["bpe"]) == list(range(60))
    assert all(
        footer not in row.text and row.n_chars == len(row.text)
        for row in rows_by_stage["line_dedup"]
    )
    assert [
        row.text for row in rows_by_stage["decontamination"] if row.doc_id == 4
    ] == [rows[4][1]]
    assert all(row.round_trips and row.n_tokens > 0 for row in rows_by_stage["bpe"])
    edge_case_ids = [
        row.doc_id for row in rows_by_stage["bpe"] if row.doc_id not in range(200)
    ]
    assert sorted(edge_case_ids, key=str) == [-5, 907, 921, 921, None]


def test_empty_input_returns_no_rows_and_retains_only_final_checkpoint(spark, root):
    documents(spark, []).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(
        f"{root}/benchmark.parquet"
    )
    get_shared_folder(spark)
    conf_overrides = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": f"{root}/shared",
    }
    with session_settings(spark, conf_overrides):
        assert corpus_pipeline.run(spark, root).isEmpty()
    assert len(list(Path(root, "shared").iterdir())) == 1


def test_tokenise_uses_one_python_worker_per_task(spark, root, capsys):
    tokenised_df = corpus_pipeline.tokenise(
        spark, documents(spark, [(1, "A short text."), (2, None)]), root
    )
    tokenised_df.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert sorted((row.doc_id, row.round_trips) for row in tokenised_df.collect()) == [
        (1, True),
        (2, True),
    ]
