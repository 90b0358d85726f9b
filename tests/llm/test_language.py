import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    assert_preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table
from wardhouse.llm import language
from wardhouse.llm.language import (
    LanguageModel,
    identify_language,
    filter_by_language,
    train_language_model,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    mislabelled = [
        (0, generate_text(50, 200, "bb"), "aa"),
        (0, generate_text(51, 200, "cc"), "aa"),
    ]
    return train_language_model(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [*rows, *mislabelled, (1, None, "xx"), (2, "", "aa"), (3, "ka", None)],
        )
    )


def test_identifies_unseen_texts_of_any_length_despite_label_noise(model):
    cases = [
        (generate_text(100 + num_words, num_words, lang).upper(), lang)
        for lang in SYLLABLES
        for num_words in (3, 30, 50_000)
    ]
    predictions = model.predict(pa.array([text for text, _ in cases])).to_pylist()
    assert [row["lang_pred"] for row in predictions] == [lang for _, lang in cases]
    assert all(0.5 < row["score"] <= 1 for row in predictions)
    assert model.languages == ("aa", "bb", "cc", "dd")


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    mixed_text = generate_text(1, 2000, "aa") + " " + generate_text(2, 9000, "cc")
    assert model.predict(pa.array([mixed_text]))[0]["lang_pred"].as_py() == "cc"
    texts = pa.array(["ka", "", "ble ond", None, "a", "да"])
    assert model.predict(texts).to_pylist() == [
        model.predict(texts[i : i + 1])[0].as_py() for i in range(6)
    ]


def test_corrects_for_false_positives_from_saturated_filter(model):
    noise = (np.random.default_rng(0).random(model.filters.shape) < 0.9).astype(
        np.uint8
    )
    filters = np.vstack([model.filters, noise])
    languages = (*model.languages, "e", "f", "g", "h", "noise")
    fp_rates = np.array(
        [*model.false_positive_rates, 0, 0, 0, 0, 0.9**language.NUM_PROBES]
    )
    mixed_texts = pa.array(
        [generate_text(1, 300, "bb") + " " + generate_text(2, 150, "dd")]
    )
    corrected = LanguageModel(languages, model.gram_lengths, filters, fp_rates)
    uncorrected = LanguageModel(languages, model.gram_lengths, filters, fp_rates * 0)
    assert [
        variant.predict(mixed_texts)[0]["lang_pred"].as_py()
        for variant in (corrected, uncorrected)
    ] == ["bb", "noise"]


def test_texts_without_letters_are_undetermined_and_no_rows_are_dropped(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 📦"),
        (None, "kati moru", "cc"),
        (None, "kati moru", "cc"),
        (4, "数据"),
    ]
    predictions_df = identify_language(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)), model
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [
        (None, "aa"),
        (None, "aa"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "aa"),
    ]
    assert (
        collect_sorted_rows(predictions_df.filter("doc_id > 0"), "score")
        == [(0.0,)] * 4
    )
    assert_preserves_conflicting_columns(predictions_df)


def test_filter_by_language_returns_matching_rows_unchanged(spark, model):
    rows = [
        (1, generate_text(70, 40, "aa")),
        (2, generate_text(71, 40, "bb")),
        (3, "xqj vvx jjq"),
        (4, "123"),
        (5, None),
    ]
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)).selectExpr(
        "*", "'own' AS score"
    )
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df
    ) == collect_sorted_rows(docs_df.filter("doc_id <= 2"))
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, languages=["bb"]), "doc_id"
    ) == [(2,)]


def test_predicts_undetermined_without_labelled_rows(spark):
    docs_df = table(spark, DOCUMENTS_SCHEMA, [(1, "words")])
    assert collect_sorted_rows(
        identify_language(docs_df, train_language_model(docs_df)), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_supports_more_than_eight_languages_with_small_sample(spark):
    scripts = {
        f"l{n:02}": str.maketrans(
            {code: 0x4E00 + 128 * n + code for code in range(97, 123)}
        )
        for n in range(11)
    }
    rows = [
        (seed, generate_text(seed, 60).translate(script), lang)
        for lang, script in scripts.items()
        for seed in range(30)
    ]
    model = train_language_model(
        table(spark, DOCUMENTS_SCHEMA, rows), sample_documents=10
    )
    predictions = model.predict(
        pa.array(
            [generate_text(99, 40).translate(script) for script in scripts.values()]
        )
    )
    assert predictions.field("lang_pred").to_pylist() == list(scripts)


def test_filter_by_language_keeps_text_mixing_allowed_languages(spark, model):
    mixed_text = " ".join(
        [
            generate_text(1, 80, "aa"),
            generate_text(2, 30, "bb"),
            generate_text(3, 30, "cc"),
        ]
    )
    docs_df = table(
        spark,
        "doc_id bigint, text string",
        [(1, mixed_text), (2, "xqj wvxk zzyq jjxw " * 20)],
    )
    assert identify_language(docs_df, model).filter("doc_id = 1").first().score < 0.5
    assert [row.doc_id for row in filter_by_language(docs_df, model).collect()] == [1]
    assert filter_by_language(docs_df, model, languages=["aa", "dd"]).count() == 0
