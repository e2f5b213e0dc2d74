"""Test the corpus pipeline end to end. The insults and the credential are synthetic."""

import pytest

import corpus_pipeline
from tallyhouse.llm import bpe
from tallyhouse.llm.vocabulary import MULTILINGUAL, read_vocabulary
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import generate_text, with_conflicting_columns, replace_words
from tests.support import make_df, collect_sorted_tuples, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def folder(spark, tmp_path):
    def write_inputs(rows, labels):
        docs = with_conflicting_columns(
            make_df(spark, DOCUMENTS_SCHEMA, rows), "score", "id", "copies", "n_tokens"
        )
        docs.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
        labels_df = make_df(spark, "doc_id bigint, toxic int", labels)
        labels_df.write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write_inputs


def test_each_stage_processes_previous_stage_output(spark, folder):
    texts = {
        n: generate_text(n) + " you stupid idiot" * (n % 4 == 0) for n in range(80)
    }
    texts |= {
        80: texts[1],
        81: replace_words(texts[2], [50]),
        82: "password: made-up-by-test",
    }
    texts |= {83: None, 84: "", 85: generate_text(85, 20_000)}
    rows = [(n, text, None, ("a", "b", None)[n % 3], None) for n, text in texts.items()]
    rows += [rows[3], (None, "no id", "en", "a", 5)]
    sf_dir = folder(rows, [(n, int(n % 4 == 0)) for n in range(60)])

    outputs = [spark.read.parquet(f"{sf_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], sf_dir), name))
    raw, non_toxic, deduplicated, redacted, mixed, encoded = outputs
    assert all(
        docs.dtypes == raw.dtypes for docs in (non_toxic, deduplicated, redacted, mixed)
    )

    non_toxic_ids = [n for n in texts if n % 4 or n >= 80]
    assert collect_sorted_tuples(non_toxic, "doc_id") == list(
        zip([*sorted([*non_toxic_ids, 3]), None])
    )
    deduplicated_ids = [n for n in non_toxic_ids if n not in (80, 81, 84)]
    assert collect_sorted_tuples(deduplicated, "doc_id") == list(
        zip([*deduplicated_ids, None])
    )
    assert collect_tuples(redacted.filter("doc_id = 82"), "text", "n_chars") == [
        ("[SECRET]", 8)
    ]
    assert redacted.count() == deduplicated.count()
    assert mixed.distinct().exceptAll(redacted).isEmpty()
    assert mixed.groupBy("doc_id").count().groupBy().max("count").first()[0] == 2

    decoded = bpe.decode_tokens(encoded, read_vocabulary(MULTILINGUAL))
    expected = [
        (doc_id, (text or "").encode())
        for doc_id, text in collect_sorted_tuples(mixed, "doc_id", "text")
    ]
    assert collect_sorted_tuples(decoded, "doc_id", "decoded") == expected


def test_empty_corpus_passes_through_all_stages(spark, folder):
    assert collect_tuples(corpus_pipeline.run(spark, folder([], []))) == []
