"""The corpus pipeline on odd documents without any label. All texts are made up for the test."""

import corpus_pipeline
from paddock.llm.queries import tokenizer_path
from tokenizers import Tokenizer

LONG = "the river runs past old mills and quiet fields towards a grey harbour where boats wait for the evening tide"


def test_odd_documents_pass_without_labels(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "Same text"), (4, "same TEXT"), (4, "same TEXT"), (5, LONG), (6, LONG + " again"), (None, "alone here"), (7, "!?")]
    docs = [(i, t, None, None, None, "x") for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, node string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    got = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # One of the equal texts, one of the near copies and one of the texts without a word stay.
    texts = {4: "same text", 5: LONG, None: "alone here"}
    assert {i: got[i] for i in texts} == {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    assert len(got) == 4 and (set(got) - set(texts)) <= {1, 2, 7}
