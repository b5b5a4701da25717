"""Test the pipeline on a synthetic corpus with one case per stage, and all queries on empty input."""

import pytest

import corpus_pipeline
from taxotrend.core.scratch import materialise
from taxotrend.llm import queries
from taxotrend.llm.tables import read_table
from tests.llm.corpus import generate_text, add_colliding_columns, write_corpus


def test_each_stage_applies_its_transformation(spark, tmp_path):
    texts = {
        n: generate_text(n, 60) + (" grubnik" if n < 30 else "") + "\nall rights kept"
        for n in range(150)
    }
    texts |= {150: texts[40] + "\nmore", 151: "all rights kept", 152: None, 153: ""}
    sources = ["a", "b", None]
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, text, None, sources[n % 3], 0) for n, text in texts.items()],
        labels=[(n, None, int(n < 30)) for n in range(120)],
    )
    docs_df = add_colliding_columns(read_table(spark, data_dir, "documents"))
    input_dtypes, rows_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialise(stage(spark, docs_df, data_dir))
        rows_by_stage[name] = sorted(docs_df.collect(), key=lambda row: row.doc_id)

    def get_doc_ids(stage_name):
        return [row.doc_id for row in rows_by_stage[stage_name]]

    assert get_doc_ids("toxicity") == list(range(30, 154))
    assert get_doc_ids("line_dedup") == [*range(30, 151), 152, 153]
    assert (
        rows_by_stage["line_dedup"][0].text,
        rows_by_stage["line_dedup"][0].n_chars,
    ) == (
        generate_text(30, 60),
        len(generate_text(30, 60)),
    )
    assert get_doc_ids("near_dedup") == [*range(30, 150), 152, 153]
    sampled_sources = [row.source for row in rows_by_stage["source_mix"]]
    assert [sampled_sources.count(source) for source in sources] == pytest.approx(
        [80, 66.7, 33.3], abs=1
    )
    assert get_doc_ids("bpe") == get_doc_ids("source_mix")
    assert all(row.n_tokens == len(row.ids) >= 60 for row in rows_by_stage["bpe"])


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.nearest_vectors,
        queries.archive_round_trip,
        queries.secret_spans,
        queries.repeated_passages,
        queries.near_duplicate_embeddings,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
