import random

from pyspark.sql import functions as F

import corpus_pipeline
from featurelab.llm.corpus import TABLES, load
from featurelab.llm.queries import BYTE_TOKENIZER
from featurelab.sources.workspace import stage
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    reference_token_ids,
    make_random_words,
    with_edge_case_rows,
)
from tests.support import collect_records


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    story, boilerplate, first, second, long_text = (
        " ".join(make_random_words(rng, n)) for n in (200, 60, 80, 80, 9000)
    )
    texts = [None, "", "12 34", story, story.replace(" ", "\n"), f"{story} more"]
    texts += [
        f"{first}\n{boilerplate}",
        f"{boilerplate} {second}",
        boilerplate,
        long_text,
        "left\n\nalone ",
    ]
    docs_df, ids_by_stage = (
        make_documents_df(spark, with_edge_case_rows(texts)[0]).withColumn(
            "lang", F.lit("w")
        ),
        [],
    )
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, "unused"))
        assert docs_df.schema == TABLES["documents"]
        ids_by_stage.append(sorted(collect_by_id(docs_df)))
    assert ids_by_stage == [
        list(range(8)),
        [0, 2, 3, 4, 5, 6, 7],
        [0, 3, 4, 5, 6, 7],
        [0, 3, 4, 6, 7],
    ]
    expected = {0: story, 3: f"{first}\n", 4: second, 6: long_text, 7: texts[-1]}
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(docs_df).items()
    } == expected
    assert collect_by_id(docs_df)[4]["n_chars"] == len(second)
    pieces = collect_records(corpus_pipeline.pack_sequences(spark, docs_df, "unused"))
    n_tokens = sum(
        len(reference_token_ids(BYTE_TOKENIZER, text)) + 1 for text in expected.values()
    )
    assert sum(piece["length"] for piece in pieces) == n_tokens


def test_language_filter_keeps_clean_documents(spark, medium_dir):
    docs_df = load(spark, medium_dir, "documents")
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, medium_dir)
    clean_df = load(spark, medium_dir, "labels").filter("quality = 1")
    assert clean_df.join(filtered_df, "doc_id", "left_anti").count() == 0


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
