"""Test each pipeline stage on a synthetic corpus with injected edge cases."""

from __future__ import annotations

import pytest
from corpora import collect_sorted, random_text, table, with_clashing_columns, words_of

import corpus_pipeline
from hoopstats.runtime import checkpointed

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = {n: random_text(n, 300) for n in range(80)} | {80: random_text("long", 60_000)}
PASSAGE = " ".join(words_of(CLEAN[2])[100:160])
QUESTION = random_text("question", 25)
PLANTED = {
    100: "$$$ ### !!! " * 50,
    101: None,
    102: "",
    110: CLEAN[1],
    111: f"{CLEAN[80]} w1",
    120: f"{random_text('own', 100)}\n{PASSAGE}",
    121: PASSAGE,
    130: f"{QUESTION}\n{random_text('other', 100)}",
    131: " ".join(words_of(QUESTION)[:15]),
}


def write_folder(spark, path, rows) -> str:
    docs = table(
        spark,
        DOCUMENTS,
        [(doc_id, text, None, None, len(text or "")) for doc_id, text in rows],
    )
    with_clashing_columns(docs).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, 1, None) for doc_id in range(70)] + [
        (100, 0, 0),
        (101, None, None),
    ]
    table(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    table(spark, "item_id long, text string", [(1, QUESTION), (2, None)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rows = [*CLEAN.items(), *PLANTED.items(), (3, CLEAN[3])]
    input_dir = write_folder(spark, tmp_path_factory.mktemp("corpus"), rows)
    stage_outputs = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(checkpointed(stage(spark, stage_outputs[-1], input_dir)))
    return stage_outputs


def test_each_stage_drops_only_expected_documents(outputs):
    ids = [{row.doc_id for row in docs.select("doc_id").collect()} for docs in outputs]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {100, 101, 102},
        {110, 111},
        {121},
        {131},
        set(),
    ]


def test_schema_is_preserved_until_final_stage(outputs):
    assert all(docs.dtypes == outputs[0].dtypes for docs in outputs[:-1])


def test_preserves_clean_text_and_removes_duplicate_and_contaminated_passages(outputs):
    actual = collect_sorted(outputs[-1])
    expected = CLEAN | {
        120: f"{random_text('own', 100)}\n",
        130: f"\n{random_text('other', 100)}",
    }
    assert [(row["doc_id"], row["text"]) for row in actual] == list(expected.items())
    for row in actual:
        assert (row["n_chars"], row["n_tokens"]) == (
            len(row["text"]),
            len(row["token_ids"]),
        )
        assert (
            row["round_trip"]
            and row["n_words"] == row["others"] == row["a.b"] == "mine"
        )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_folder(spark, tmp_path, []))
    assert result.isEmpty() and result.columns[-3:] == [
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
