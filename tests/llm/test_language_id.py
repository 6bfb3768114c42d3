import pytest

from headroom.llm import language_id
from headroom.llm.inputs import read_corpus
from tests.llm.corpus import with_conflicting_columns, generate_random_text
from tests.support import values

# Synthetic languages with disjoint alphabets. The URLs below are also synthetic.
LANGUAGE_ALPHABETS = {"de": "abcd", "en": "efgh", "fr": "ijkl"}


@pytest.fixture(scope="module")
def profiles(spark):
    texts = [
        (f" {lang.upper()}-x", generate_random_text(0, 3000, alphabet))
        for lang, alphabet in LANGUAGE_ALPHABETS.items()
    ]
    edge_cases = [(None, "abc"), ("", "abc"), ("de", None), ("xx", "")]
    docs_df = spark.createDataFrame(texts + edge_cases, "lang string, text string")
    return language_id.fit_profiles(with_conflicting_columns(docs_df))


def make_page(url, text_language=None, declared=None, length=40):
    opening_tag = f'<html lang="{declared}">' if declared else "<html>"
    return (
        url,
        f"{opening_tag}<p>{generate_random_text(1, length, LANGUAGE_ALPHABETS[text_language]) if text_language else ''}</p>",
    )


def run_language_id(spark, profiles, pages):
    indexed_pages = [(n, *row) for n, row in enumerate(pages)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(indexed_pages, "page_id long, url string, html string")
    )
    return (
        language_id.identify_languages(pages_df, profiles).orderBy("page_id").collect()
    )


def test_each_signal_determines_language_when_others_are_missing(spark, profiles):
    background = [
        make_page(f"http://{n}.test/", lang)
        for n, lang in enumerate([*LANGUAGE_ALPHABETS] * 20)
    ]
    background += [make_page("http://shop.site.test/", "de")] * 12 + [
        make_page("//fr.site.test", "fr")
    ] * 6
    background += [make_page("http://other.test/", "en")] * 30
    cases = {
        make_page("http://user@FR.site.test.:80/x"): "fr",
        make_page("http://new.site.test/"): "de",
        make_page("http://unheard-of.test/"): "en",
        make_page("http://made-up.fr/"): "fr",
        make_page(None, declared="DE-at"): "de",
        make_page("http://shop.site.test/", "fr", declared="en"): "fr",
    }
    predictions = run_language_id(spark, profiles, [*cases, *background])
    assert [row.language for row in predictions[: len(cases)]] == list(cases.values())


def test_unreliable_declared_language_is_downweighted(spark, profiles):
    unreliable_pages = [
        make_page(None, lang, declared="en") for lang in LANGUAGE_ALPHABETS
    ] * 30
    reliable_pages = [make_page(None, "de", declared="de")] * 30
    blank_pages = [make_page(None, declared="en"), make_page(None, declared="de")]
    english, german, *_ = run_language_id(
        spark, profiles, blank_pages + unreliable_pages + reliable_pages
    )
    assert english.confidence < 0.4 and (german.language, german.confidence > 0.95) == (
        "de",
        True,
    )


def test_priors_are_smoothed_hierarchically(spark, profiles):
    blank_page, *_ = run_language_id(
        spark, profiles, [make_page("a.test")] + [make_page("a.test", "de")] * 3
    )
    prior = (3 + 1) / (3 + 3)
    for _ in ("suffix", "domain", "host"):
        prior = (3 + 5 * prior) / (3 + 5)
    assert blank_page.confidence == pytest.approx(prior)


def test_scores_only_visible_text_and_keeps_malformed_pages(spark, profiles):
    hidden = generate_random_text(2, 200, LANGUAGE_ALPHABETS["en"])
    visible = generate_random_text(3, 10, LANGUAGE_ALPHABETS["fr"])
    html = f'<script>"</p>" {hidden}</script><!-- > {hidden} -->'
    html += f'<b title="{hidden}">{visible}<style>{hidden}'
    edge_cases = [
        (None, None),
        ("", ""),
        (":::", "<" * 50_000),
        ("http://[::1]/", "<a " * 50_000),
    ]
    predictions = run_language_id(
        spark,
        profiles,
        [(None, html), make_page("x", "de", length=50_000), *edge_cases, *edge_cases],
    )
    assert [row.text_language for row in predictions[:4]] == ["fr", "de", None, None]
    assert len(predictions) == 10 and all(
        1 / 3 <= row.confidence <= 1 for row in predictions
    )


def test_decodes_html_character_references(spark, profiles):
    escaped = "".join(
        f"&#{ord(letter)};"
        for letter in generate_random_text(4, 20, LANGUAGE_ALPHABETS["fr"])
    )
    assert (
        run_language_id(spark, profiles, [(None, f"{escaped} &#{'9' * 9999};")])[
            0
        ].language
        == "fr"
    )


def test_handles_ties_and_empty_inputs(spark, profiles):
    assert run_language_id(spark, profiles, [(None, None)])[0].language == "de"
    assert run_language_id(spark, profiles, []) == []
    empty_profiles = language_id.fit_profiles(
        spark.createDataFrame([], "lang string, text string")
    )
    assert (
        run_language_id(spark, empty_profiles, [make_page("x", "de")])[0].language
        == language_id.UNDETERMINED
    )


def test_fusion_outperforms_text_only_on_short_held_out_texts(spark, sample_dir):
    docs_df = read_corpus(spark, sample_dir)
    profiles = language_id.fit_profiles(docs_df.filter("doc_id % 2 = 0"))

    def compute_accuracies(html_expr):
        url_expr = "concat(lang, doc_id % 3, '.test') AS url"
        held_out_df = docs_df.filter("doc_id % 2 = 1")
        pages_df = held_out_df.selectExpr(
            "lang AS page_id", url_expr, f"{html_expr} AS html"
        )
        accuracy_exprs = (
            f"avg(int(page_id <=> {prediction_col}))"
            for prediction_col in ("text_language", "language")
        )
        return (
            language_id.identify_languages(pages_df, profiles)
            .selectExpr(*accuracy_exprs)
            .first()
        )

    assert min(compute_accuracies("text")) > 0.97
    text_accuracy, fused_accuracy = compute_accuracies("right(text, 4)")
    assert fused_accuracy > max(text_accuracy + 0.03, 0.95)


def test_sample_predictions_match_declared_languages(spark, sample_dir):
    predictions = values(
        language_id.page_languages(spark, sample_dir), "declared_language", "language"
    )
    assert (
        sum(declared == language for declared, language in predictions)
        >= 0.98 * len(predictions)
        > 0
    )
