"""All URLs in these tests are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from evenkeel.llm.boosting import BoostingConfig, train_boosted_trees
from evenkeel.llm.url_filter import filter_urls, train_url_model
from tests.llm.corpus import with_extra_columns, random_words
from tests.support import assert_same_rows, create_df

LABELLED_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = "verdict string, host string, path string"


def generate_labelled_urls(seed, count):
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host, *path = random_words(rng, rng.randint(2, 4))
        benign_url = f"https://{host}.example/{'/'.join(path)}"
        spam_urls = [
            f"http://{rng.randbytes(8).hex()}.example/{path[0]}",
            f"{benign_url}?a=1&b=2&click={rng.randrange(999)}&ref=x",
            benign_url.replace(".example", ".invalid"),
        ]
        rows.append(
            (rng.choice(spam_urls), True)
            if rng.random() < 0.25
            else (benign_url, False)
        )
    return rows


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(create_df(spark, LABELLED_SCHEMA))


def test_classifies_held_out_urls_by_lexical_features(spark):
    edge_cases = [(None, False), ("", None), *[("https://hot.example/", False)] * 300]
    model = train_url_model(
        create_df(spark, LABELLED_SCHEMA, generate_labelled_urls(1, 600) + edge_cases),
        BoostingConfig(trees=4, max_rows=400),
    )
    predictions = filter_urls(
        create_df(spark, LABELLED_SCHEMA, generate_labelled_urls(2, 300)),
        create_df(spark, RULES_SCHEMA),
        model,
    ).collect()
    assert (
        sum((row.verdict == "block") == row.blocked for row in predictions)
        >= 0.98 * 300
    )


def test_longest_matching_rule_takes_precedence(spark, untrained, as_if_large):
    rules = [
        ("allow", "test", "/"),
        ("block", "shop.test", "/en/"),
        ("allow", "WWW.shop.test", "/en/"),
    ]
    rules += [
        ("allow", "tie.example", ""),
        *[("block", "tie.example", "")] * 2,
        ("block", None, "/"),
    ]
    long_host = "a." * 20_000 + "shop.test"
    expected = [
        (
            "https://M.Shop.test/en/1?x=/#y",
            "m.shop.test",
            "/en/1",
            "shop.test/en/",
            "block",
        ),
        (
            "http://a.www.shop.test/en/",
            "a.www.shop.test",
            "/en/",
            "www.shop.test/en/",
            "allow",
        ),
        ("http://workshop.test/en/", "workshop.test", "/en/", "test/", "allow"),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "allow"),
        ("http://shop.test?to=http://b/en/", "shop.test", "", None, "allow"),
        ("x://É.test:80/\n", "É.test:80", "/\n", None, "allow"),
        (f"http://{long_host}/en/", long_host, "/en/", "shop.test/en/", "block"),
        *[("http://tie.example#top", "tie.example", "", "tie.example", "block")] * 40,
        *[(url, "", "", None, "allow") for url in (None, "", "shop.test/en/")],
    ]
    pages_df = with_extra_columns(
        create_df(spark, "url string", [row[:1] for row in expected]),
        "host",
        "suffix",
        "url_length",
    )
    verdicts_df = filter_urls(
        pages_df, create_df(spark, RULES_SCHEMA, rules), untrained
    )
    result_df = verdicts_df.select(
        "url", "host", "path", "rule", "verdict", "suffix", "url_length"
    )
    assert_same_rows(result_df, [(*row, "mine", "mine") for row in expected])


def test_empty_table(spark, untrained):
    assert filter_urls(
        create_df(spark, "url string"), create_df(spark, RULES_SCHEMA), untrained
    ).isEmpty()


def test_boosted_stumps_learn_diagonal_decision_boundary(spark):
    grid_df = create_df(
        spark,
        "x int, y int, above boolean",
        [(x, y, x + y > 2) for x in range(3) for y in range(3)],
    )
    train_df = grid_df.withColumn("copy", explode(sequence(lit(1), lit(50))))
    model = train_boosted_trees(
        train_df, ["x", "y"], "above", BoostingConfig(trees=8, depth=1, learning_rate=1)
    )
    assert grid_df.filter(
        (model.probability(["x", "y"]) > 0.5) != col("above")
    ).isEmpty()
