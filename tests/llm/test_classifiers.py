"""Tests for the toxicity classifier chain and the URL filter on held-out data. All texts and hosts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meancross.llm import queries, toxicity
from meancross.llm.logistic import SparseRows, fit_logistic, logistic
from meancross.llm.toxicity import drop_toxic, fit_chain, score_toxicity
from meancross.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from meancross.sources.tables import read_table
from tests.llm import made_up
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text
from tests.made_up import make_dataframe

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
INSULTS = ["Blorfhead", "“gnarp”", "zwibbelig,"]
THREATS = ["SMORK!", "krunzt"]
RULES = [
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "a.example.net", "/e"),
]


def generate_labelled_texts(first_seed, count):
    for seed in range(first_seed, first_seed + count):
        rng = random.Random(seed)
        insult = rng.random() < 0.15
        threat = rng.random() < 0.1
        words = [
            generate_text(seed, 40),
            *rng.sample(INSULTS, 2 * insult),
            generate_text(-seed, 40),
            *rng.sample(THREATS, threat),
        ]
        yield " ".join(words), (int(insult), int(threat), int(insult or threat))


def generate_labelled_urls(first_seed, count):
    for seed in range(first_seed, first_seed + count):
        rng = random.Random(seed)
        name = generate_text(seed, 2).replace(" ", "")
        suffix = rng.choice(["", "", "", "", "-jackpot"])
        folder = rng.choice(["news", "wiki", "shop", "a", "warez"])
        yield f"https://{name}{suffix}.test/{folder}/{seed}?jackpot", int(
            bool(suffix) or folder == "warez"
        )


@pytest.fixture(scope="module")
def chain(spark):
    texts, targets = zip(*generate_labelled_texts(1, 900))
    labels = [(doc_id, *row) for doc_id, row in enumerate(targets)]
    labels += [
        labels[0],
        (1, None, None, None),
        (2, None, *targets[2][1:]),
        (10**6, 1, 1, 1),
        (None, 1, 1, 1),
    ]
    return fit_chain(
        documents(spark, list(texts)),
        make_dataframe(spark, labels, LABELS_SCHEMA),
        CATEGORIES,
        max_examples=800,
    )


@pytest.fixture(scope="module")
def url_model(spark):
    rows = [*generate_labelled_urls(0, 400), (None, 0), ("http://x/", None)]
    return fit_url_model(make_dataframe(spark, rows, "url string, blocked int"))


def test_fit_logistic_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 5))
    labels = dense @ np.arange(5) + rng.normal(size=300) > 3
    features = SparseRows(
        *np.indices(dense.shape).reshape(2, -1), dense.ravel(), dense.shape
    )
    weights, intercept = fit_logistic(features, labels, penalty=2)
    sample_weights = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    errors = sample_weights * (logistic(dense @ weights + intercept) - labels)
    assert [*(errors @ dense + 2 * weights), errors.sum()] == pytest.approx(
        [0] * 6, abs=0.05
    )


def test_chain_predicts_all_categories_on_held_out_texts(spark, chain):
    texts, targets = zip(*generate_labelled_texts(5_000, 400))
    scored = (
        score_toxicity(documents(spark, list(texts)), chain).toArrow().sort_by("doc_id")
    )
    predicted = (
        np.column_stack([scored[f"p_{category}"] for category in CATEGORIES]) > 0.5
    )
    assert (predicted == np.array(targets)).mean(axis=0).min() >= 0.99


def test_chain_learns_insults_in_low_resource_language(spark):
    # Synthetic insults from a language with only three texts labelled toxic.
    rare_insults = "vrakk olmsk drubb yxxel"
    texts = [
        f"{generate_text(seed, 10)} {rare_insults if seed < 3 else 'gnarp' * (seed < 50)}"
        for seed in range(400)
    ]
    labels_df = make_dataframe(
        spark,
        [(doc_id, int(doc_id < 50)) for doc_id in range(400)],
        "doc_id long, toxic int",
    )
    chain = fit_chain(documents(spark, texts), labels_df, ["toxic"])
    test_df = documents(
        spark,
        [
            f"{generate_text(seed, 10)} {rare_insults * (seed % 2)}"
            for seed in range(1_000, 1_020)
        ],
    )
    assert sorted(
        row.doc_id for row in drop_toxic(test_df, chain, "toxic").collect()
    ) == list(range(0, 20, 2))


def test_last_classifier_uses_earlier_predictions(chain):
    assert (chain["toxic"].weights[-2:] > 0.5).all()


def test_out_of_fold_predictions_do_not_leak_labels():
    labels = np.arange(120) % 2
    fold_ids = np.arange(120) // 40
    positives = np.flatnonzero(labels)
    fold_specific_bags = toxicity._Bags(
        np.arange(3, dtype=np.uint64), fold_ids[positives], positives, 120
    )
    empty_predictions = np.empty((120, 0))
    overfit_model = toxicity._fit_category_classifier(
        fold_specific_bags, empty_predictions, labels > 0, labels >= 0
    )
    assert (
        (overfit_model.predict(fold_specific_bags, empty_predictions) > 0.5) == labels
    ).all()
    assert (
        np.ptp(
            toxicity._predict_out_of_fold(
                fold_specific_bags, empty_predictions, labels, fold_ids
            )
        )
        < 1e-6
    )


def test_drop_toxic_removes_long_toxic_text_and_preserves_other_rows(spark, chain):
    texts = [
        f"{generate_text(0, 200_000)} gnarp blorfheads",
        generate_text(0, 200_000),
        *EDGE_CASE_TEXTS * 2,
    ]
    docs_df = made_up.with_conflicting_columns(documents(spark, texts)).withColumn(
        "p_toxic", F.lit("mine")
    )
    non_toxic = drop_toxic(docs_df, chain, "toxic").toArrow().sort_by("doc_id")
    assert non_toxic.to_pylist() == docs_df.toArrow().sort_by("doc_id").to_pylist()[1:]


def test_untrained_chain_keeps_all_rows_and_handles_empty_input(spark):
    untrained_chain = fit_chain(
        documents(spark, []), make_dataframe(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert (
        drop_toxic(documents(spark, ["gnarp", None]), untrained_chain, "toxic").count()
        == 2
    )
    assert score_toxicity(documents(spark, []), untrained_chain).isEmpty()


def test_toxicity_query_agrees_with_labels(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels").select(
        "doc_id", F.col("toxic").alias("label")
    )
    classified_df = queries.toxic_documents(spark, sample_dir).join(labels_df, "doc_id")
    toxic_rate_by_label = dict(
        classified_df.groupBy("label").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert toxic_rate_by_label[0] < 0.01
    assert toxic_rate_by_label[1] > 0.6


def test_url_model_classifies_unseen_hosts_and_paths(spark, url_model):
    rows = classify_urls(
        make_dataframe(
            spark, generate_labelled_urls(1_000, 400), "url string, blocked int"
        ),
        url_model,
    ).collect()
    assert np.mean([(row.verdict == BLOCK) == row.blocked for row in rows]) >= 0.98


def test_longest_matching_rule_overrides_model(spark, url_model):
    cases = {
        "HTTP://WWW.Example.NET/en/warez?q#f": (
            "www.example.net",
            "/en/warez",
            "example.net/en/",
            ALLOW,
        ),
        "http://a.example.net/en/": ("a.example.net", "/en/", "example.net/en/", ALLOW),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://anexample.net/en/": ("anexample.net", "/en/", "net/", BLOCK),
        "http://wiki.net?/news/": ("wiki.net", "", None, ALLOW),
        "x://Émagnet/news/\nhttp://b.net/#": (
            "Émagnet",
            "/news/\nhttp://b.net/",
            None,
            ALLOW,
        ),
        f"http://ba-jackpot.test/{'z' * 500_000}": (
            "ba-jackpot.test",
            f"/{'z' * 500_000}",
            None,
            BLOCK,
        ),
    }
    cases |= dict.fromkeys([None, "", "example.net/en/"], ("", "", None, ALLOW))
    urls_df = made_up.with_conflicting_columns(
        make_dataframe(
            spark, [(url, "stale") for url in cases] * 2, "url string, host string"
        )
    )
    rows = classify_urls(urls_df, url_model, RULES).toArrow().to_pylist()
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == list(cases.values()) * 2
    made_up.assert_conflicting_columns_preserved(rows)


def test_large_blocklist_lookup_avoids_shuffle(spark, url_model, capsys):
    rules = [Rule(BLOCK, f"site{i}.test") for i in range(20_000)]
    rules += [
        Rule(ALLOW, "site7.test"),
        Rule(ALLOW, "a.site8.test"),
        Rule(BLOCK, "site8.test", "/ab"),
    ]
    cases = {
        "http://www.site19999.test/a": ("site19999.test/", BLOCK),
        "http://site7.test/": ("site7.test/", BLOCK),
        "http://b.a.site8.test/ab": ("a.site8.test/", ALLOW),
        "http://ba.site8.test/ab": ("site8.test/ab", BLOCK),
    }
    classified_df = classify_urls(
        make_dataframe(spark, [(url,) for url in cases], "url string"), url_model, rules
    )
    classified_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert {
        row.url: (row.rule, row.verdict) for row in classified_df.collect()
    } == cases


def test_untrained_url_model_allows_all_urls_and_handles_empty_input(spark):
    empty_df = make_dataframe(spark, [], "url string, blocked int")
    untrained_model = fit_url_model(empty_df)
    assert (
        classify_urls(
            make_dataframe(spark, [("http://jackpot.test/",)], "url string"),
            untrained_model,
        )
        .first()
        .verdict
        == ALLOW
    )
    assert classify_urls(empty_df, untrained_model, RULES).isEmpty()
