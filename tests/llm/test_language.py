"""Tests for language identification: held-out accuracy and the effect of each signal."""

import pytest
from pyspark.sql.functions import avg, col, count, count_if, lit, xxhash64

from caselake.llm import jobs, language
from tests.builders import count_rows, make_df
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    collect_by_id,
    generate_text,
    add_conflicting_columns,
)

EVIDENCE_SCHEMA = "name string, text string, declared string, host string"
# A word that occurs equally often in every language's training text.
NEUTRAL_TEXT = "oxo"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"{generate_text(1, 4000, code)[:9000]} {NEUTRAL_TEXT}" * 9, code)
        for code in SYLLABLES
    ]
    return language.train_trigram_model(
        make_df(spark, "text string, lang string", [*rows, ("x", None)])
    )


def test_metadata_resolves_ambiguous_text_and_clear_text_overrides_it(spark, model):
    host_languages = {
        "a.shop.de": "de",
        "b.diario.com": "es",
        "c.news.com": "en",
        "d.news.com": "es",
    }
    background_rows = [
        (f"{host}{seed}", generate_text(seed, 30, code), code, host)
        for host, code in host_languages.items()
        for seed in range(60)
    ]
    cases = {
        ("host", NEUTRAL_TEXT, None, "c.news.com"): "en",
        ("domain", NEUTRAL_TEXT, None, "new.diario.com"): "es",
        ("suffix", NEUTRAL_TEXT, None, "unheard-of.de"): "de",
        ("declaration", NEUTRAL_TEXT, "DE-at", "elsewhere.net"): "de",
        ("text", generate_text(99, 30, "en"), "de", "a.shop.de"): "en",
        ("script", "это совсем другой язык", "en", "c.news.com"): "und",
    }
    signals_df = make_df(spark, EVIDENCE_SCHEMA, [*background_rows, *cases])
    rows = collect_by_id(
        language.identify_languages(signals_df, model, wanted=["de", "en"]), "name"
    )
    for (name, *_), code in cases.items():
        assert (name, rows[name].language, rows[name].kept) == (
            name,
            code,
            code in ("de", "en"),
        )


def test_handles_edge_case_rows(spark, model):
    rows = [
        ("long", generate_text(5, 200_000, "es"), None, None),
        *[("twice", generate_text(6, 9), "", "")] * 2,
    ]
    rows += [
        ("null", None, "en", "x"),
        ("empty", "", "en", "x"),
        (None, "12 + 3", None, None),
    ]
    result = language.identify_languages(
        add_conflicting_columns(make_df(spark, EVIDENCE_SCHEMA, rows)), model
    )
    assert count_rows(result, "name", "language", "kept", "row") == {
        ("long", "es", True, "extra"): 1,
        ("twice", "en", True, "extra"): 2,
        **{(name, "und", False, "extra"): 1 for name in ("null", "empty", None)},
    }


def test_filter_drops_rejected_documents_and_corrects_labels(spark, model):
    german_text = generate_text(7, 40, "de")
    rows = [
        (1, german_text, "de", "s", 1),
        (2, None, "de", "s", 0),
        (2, german_text, "en", None, None),
    ]
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [*rows, *[(None, german_text, None, "s", 1)] * 2]
    )
    filtered_df = language.filter_languages(add_conflicting_columns(docs), model)
    assert count_rows(filtered_df, "doc_id", "lang") == {
        (1, "de"): 1,
        (2, "de"): 1,
        (None, "de"): 2,
    }
    assert filtered_df.columns == add_conflicting_columns(docs).columns


@pytest.mark.parametrize("rows", [[], [(1, "words", None, None, None)]])
def test_empty_or_unlabelled_input_returns_no_rows(spark, rows):
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    assert (
        language.filter_languages(docs, language.train_trigram_model(docs)).collect()
        == []
    )


def test_extracts_text_declared_language_and_host_from_page(spark):
    html = "<HTML dir=ltr LANG='pt-BR'><script>a<b</script><!-- no --><nav>x</nav><p>sim&nbsp;é"
    pages = make_df(
        spark, "url string, html string", [("http://me@A.br:80/x", html), (None, None)]
    )
    rows = pages.select(language.page_language_signals()).collect()
    assert [(row.text.split(), *row[1:]) for row in rows] == [
        (["sim", "é"], "pt-BR", "a.br"),
        ([], "", ""),
    ]


def test_held_out_accuracy_without_declared_language(spark, sample_dir):
    docs = jobs.read(spark, sample_dir, "documents")
    is_held_out = xxhash64("text") % 2 == 0
    signals_df = docs.filter(is_held_out).select(
        "lang", *language.document_language_signals()
    )
    masked_df = signals_df.withColumn("declared", lit(""))
    result = language.identify_languages(
        masked_df, language.train_trigram_model(docs.filter(~is_held_out))
    )
    assert (
        result.agg(avg((col("language") == col("lang")).cast("int"))).first()[0] > 0.96
    )


def test_job_classifies_every_document_and_page(spark, sample_dir):
    result = jobs.text_languages(spark, sample_dir)
    *id_counts, kept_count = result.agg(
        count("doc_id"), count("page_id"), count_if("kept")
    ).first()
    assert id_counts == [
        jobs.read(spark, sample_dir, name).count() for name in ("documents", "pages")
    ]
    assert kept_count > 0.98 * sum(id_counts)
