"""Tests for URL filtering. All hosts and URLs are fictitious."""

import math
from collections import Counter

import pytest

from stageflow.llm import sql
from stageflow.llm.jobs import URL_RULES, page_url_verdicts
from stageflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    END,
    START,
    UrlRule,
    apply_rules,
    character_probabilities,
    count_ngrams,
    filter_urls,
    log_ratios,
)
from stageflow.sources.storage import materialize
from tests.llm.corpus import VOCABULARY, create_df_with_colliding_columns
from tests.support.tables import assert_matches_sql, collect_sorted_rows

URL_RULE_CASES = [
    (
        "http://A.Example.COM/en/X?q=/1#f",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        BLOCK,
    ),
    (
        "https://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("x://net/es/a://b", "net", "/es/a://b", "net/es/", BLOCK),
    ("http://example.com?next=/en/", "example.com", "", None, None),
    ("http://É.example.com:80/en/", "É.example.com:80", "/en/", None, None),
    ("example.com/en/", "", "", None, None),
    (None, "", "", None, None),
]


def create_pages_df(spark, rows):
    return create_df_with_colliding_columns(spark, "page_id long, url string", rows)


def naive_log_likelihood(
    text: str, counts: Counter, alphabet_size: int, order: int
) -> float:
    """Compute the mean log-likelihood per character by iterating over every context of each character."""
    padded_text, total = START + text + END, 0.0
    for i in range(1, len(padded_text)):
        probability = 1 / alphabet_size
        for context in (
            padded_text[start:i] for start in range(i, max(i - order, -1), -1)
        ):
            if next_char_counts := [
                count
                for gram, count in counts.items()
                if count and gram != START and gram[:-1] == context
            ]:
                backoff_weight = len(next_char_counts) + (
                    counts[context] - sum(next_char_counts) if context else 0
                )
                probability = (
                    counts[context + padded_text[i]] + backoff_weight * probability
                ) / (sum(next_char_counts) + backoff_weight)
        total += math.log(probability)
    return total / (len(padded_text) - 1)


def test_applies_longest_matching_rule(spark):
    result_df = apply_rules(
        create_pages_df(spark, enumerate(case[0] for case in URL_RULE_CASES)), URL_RULES
    )
    assert collect_sorted_rows(result_df) == [
        (page_id, *case[1:]) for page_id, case in enumerate(URL_RULE_CASES)
    ]


def test_sample_rule_verdicts_match_sql_and_every_url_has_a_verdict(
    spark, corpus, corpus_dir
):
    verdicts_df = page_url_verdicts(spark, corpus_dir)
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(rule_verdicts_df, corpus, sql.URL_RULE_VERDICTS)
    assert set(collect_sorted_rows(verdicts_df.filter("rule IS NULL"), "verdict")) == {
        (ALLOW,),
        (BLOCK,),
    }


def test_smoothed_probabilities_sum_to_one_for_each_context(spark):
    examples_df = create_df_with_colliding_columns(
        spark,
        "text string, label int",
        [(f"{word}.test/{word}", 1) for word in VOCABULARY[:300]],
    )
    counts_df = materialize(count_ngrams(examples_df, 4))
    counts = dict(collect_sorted_rows(counts_df, "gram", "allowed"))
    alphabet = [gram for gram in counts if len(gram) == 1 and gram != "#"] + ["~"]
    assert END in alphabet and counts[".tes"] == 300
    contexts = ("", "#", "#ba", "tes", "e.t", "~~~")
    ngrams_df = create_df_with_colliding_columns(
        spark,
        "gram string",
        [(context + character,) for context in contexts for character in alphabet],
    )
    probabilities = dict(
        collect_sorted_rows(
            character_probabilities(ngrams_df.select("gram"), counts_df),
            "gram",
            "allowed",
        )
    )
    for context in contexts:
        assert math.isclose(
            sum(probabilities[context + character] for character in alphabet), 1
        )


def test_log_ratios_match_naive_scoring_without_broadcast(spark, unhelpful_session):
    examples = [
        (f"{word}.{'ab'[i % 2]}/🙂{word}", i % 2)
        for i, word in enumerate(VOCABULARY[:80])
    ]
    counts_df = materialize(
        count_ngrams(
            create_df_with_colliding_columns(spark, "text string, label int", examples),
            4,
        )
    )
    allowed_counts, blocked_counts = (
        Counter(dict(collect_sorted_rows(counts_df, "gram", model)))
        for model in ("allowed", "blocked")
    )
    alphabet_size = sum(len(gram) == 1 for gram in allowed_counts)
    texts = ["", "b", "bade.a/🙂fi", "~é.b/🙂🙂go", "bade.a/🙂fi"]
    expected = [
        naive_log_likelihood(text, allowed_counts, alphabet_size, 4)
        - naive_log_likelihood(text, blocked_counts, alphabet_size, 4)
        for text in texts
    ]
    ratios = collect_sorted_rows(
        log_ratios(
            create_df_with_colliding_columns(
                spark, "row long, text string", enumerate(texts)
            ),
            counts_df,
            4,
        )
    )
    assert [ratio for _, ratio in ratios] == pytest.approx(expected, abs=1e-8)


def test_unmatched_urls_get_verdict_of_similar_matched_urls(spark):
    def make_urls(words, allowed_suffix, blocked_suffix):
        allowed_urls = [
            f"https://news.{word}.{allowed_suffix}/article/{len(word)}"
            for word in words
        ]
        return allowed_urls + [
            f"https://{word}-jackpot77.{blocked_suffix}/win/{word}" for word in words
        ]

    pages_df = create_pages_df(
        spark,
        enumerate(
            make_urls(VOCABULARY[300:340], "test", "test")
            + make_urls(VOCABULARY[:200], "aa", "bb")
        ),
    )
    verdicts_df = filter_urls(
        pages_df, [UrlRule(ALLOW, "aa"), UrlRule(BLOCK, "bb")]
    ).filter("rule IS NULL")
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict") == list(
        enumerate([ALLOW] * 40 + [BLOCK] * 40)
    )


def test_every_edge_case_row_gets_a_verdict(spark, unhelpful_session):
    urls = [case[0] for case in URL_RULE_CASES] * 2 + [
        "",
        "http://long.test/" + "a🙂" * 50_000,
    ]
    verdicts = filter_urls(
        create_pages_df(spark, [(None, url) for url in urls]), URL_RULES
    ).collect()
    assert len(verdicts) == len(urls)
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 <= row.allow_probability <= 1
        for row in verdicts
    )


@pytest.mark.parametrize("rules", [[], [UrlRule(BLOCK, "bb")]])
def test_allows_unmatched_urls_when_training_data_is_insufficient(spark, rules):
    pages_df = create_pages_df(
        spark,
        enumerate(
            ["http://a.test/", *[f"http://{word}.bb/" for word in VOCABULARY[:30]]]
        ),
    )
    assert collect_sorted_rows(
        filter_urls(pages_df, rules), "page_id", "verdict", "allow_probability"
    )[0] == (0, ALLOW, 0.5)


def test_empty_input_returns_no_verdicts(spark):
    assert filter_urls(create_pages_df(spark, []), URL_RULES).collect() == []
