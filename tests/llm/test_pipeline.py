from collections import Counter

import corpus_pipeline
from pricecast.sources.workspace import checkpoint_to_parquet
from tests.llm.corpus import documents, generate_text
from tests.support import collect_rows


def test_each_stage_produces_expected_output(spark):
    clean_rows = [(n, generate_text(900, n), "en", "src0") for n in range(30)]
    clean_rows += [(n, generate_text(900, n, "south"), "es", "src0") for n in (30, 31)]
    digits_only = "1 2 3"
    exact_dup = clean_rows[1][1].replace(" ", "", 9)
    near_dup = clean_rows[2][1] + " more"
    bad_rows = [
        (40 + n, text, "en", "src0")
        for n, text in enumerate([digits_only, exact_dup, near_dup])
    ]
    docs, ids_by_stage = documents(spark, clean_rows + bad_rows), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        docs = checkpoint_to_parquet(stage(spark, docs, "unused"))
        ids_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))
        )

    assert ids_by_stage[:3] == [
        Counter([*range(32), *remaining]) for remaining in ([41, 42], [42], [])
    ]
    assert (
        ids_by_stage[3][30] == ids_by_stage[3][31] == 2 and len(ids_by_stage[3]) == 30
    )
    assert (
        ids_by_stage[4] == ids_by_stage[3]
        and docs.filter("size(token_ids) < 900").isEmpty()
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/odd/documents.parquet")
    ids = {
        doc_id
        for doc_id, *_ in collect_rows(corpus_pipeline.run(spark, f"{tmp_path}/odd"))
    }
    assert {5, 6, 7, 8, None} <= ids and not ids & {1, 2, 3, 2**62}
    no_docs.write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").isEmpty()
