"""Test URL rules and benchmark contamination against reference SQL and hand-computed cases. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import size

from liftgauge.llm import blocklists
from liftgauge.llm.definitions import BENCHMARK_CONTAMINATION_SQL, URL_VERDICTS_SQL
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text, run_corpus_sql
from tests.support import assert_same_rows

JOBS = [
    (blocklists.url_verdicts, URL_VERDICTS_SQL),
    (blocklists.benchmark_contamination, BENCHMARK_CONTAMINATION_SQL),
]
RULE_SCHEMA = "verdict string, host string, path string"


@pytest.mark.parametrize(("job", "statement"), JOBS, ids=["urls", "benchmark"])
def test_job_matches_reference_sql(spark, corpus, job, statement):
    assert_same_rows(job(spark, corpus), run_corpus_sql(corpus, statement))


@pytest.mark.parametrize(("job", "statement"), JOBS, ids=["urls", "benchmark"])
def test_job_matches_reference_sql_without_broadcast(
    scattered, odd_corpus, monkeypatch, job, statement
):
    monkeypatch.setattr(blocklists, "MAX_BROADCAST_ROWS", 0)
    scattered.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(job(scattered, odd_corpus), run_corpus_sql(odd_corpus, statement))


def test_url_matching_handles_wildcards_ties_and_rules_without_tokens(spark):
    rules = [
        ("block", None, "*/ads/*.gif"),
        ("block", "track*.test", None),
        ("block", "*", "*casino*"),
        ("allow", "Tie.test", "/a+b"),
        ("block", "tie.test", "/a+b"),
        (None, "plain.test", "/"),
    ]
    expected = {
        "http://news.test/x/ads/y/z.gifv": ("**/ads/*.gif", "block"),
        "http://news.test/loads/z.gif": (None, "review"),
        "http://eu.tracker9.test": ("track*.test", "block"),
        "http://track.other/a.test": (None, "review"),
        "http://games.test/bestcasinos": ("**casino*", "block"),
        "http://tie.test/a+bc": ("tie.test/a+b", "block"),
        "http://tie.test/aab": (None, "review"),
        "http://plain.test/": (None, "review"),
    }
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id long, url string")
    verdicts = blocklists.match_url_rules(
        pages, spark.createDataFrame(rules, RULE_SCHEMA), default="review"
    )
    assert {row.url: (row.rule, row.verdict) for row in verdicts.collect()} == expected


def test_rules_are_indexed_by_rarest_complete_token(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        blocklists, "new_run_folder", lambda spark, job: str(tmp_path / job)
    )
    urls = [
        "http://big.test/en/1",
        "http://big.test/en/2",
        "http://small.test/en/3",
        "http://big.test/es/4",
    ]
    rules = [("block", "small.test", "/en/rare"), ("block", "big.test", "/es/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocklists.match_url_rules(pages, spark.createDataFrame(rules, RULE_SCHEMA))
    index = spark.read.parquet(str(tmp_path / "rule_index")).collect()
    assert {row.rule: row.token for row in index} == {
        "small.test/en/rare": "small",
        "big.test/es/": "es",
    }


def test_contamination_threshold_is_five_percent_of_words(spark):
    item_words = generate_text(1, 20).split()
    texts = [
        item_words[:13] + generate_text(2, 247).split(),
        item_words[:13] + generate_text(2, 248).split(),
        item_words[:12],
        item_words[:6] + item_words[7:14],
    ]
    documents = spark.createDataFrame(
        [(doc_id, " ".join(text), None) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    benchmark = spark.createDataFrame(
        [(5, " ".join(item_words))], "item_id long, text string"
    )

    result = blocklists.find_contamination(documents, benchmark)
    rows = result.orderBy("document.doc_id").collect()
    assert [(row.hit_positions, row.contaminated) for row in rows] == [
        (list(range(13)), True),
        (list(range(13)), False),
        ([], False),
        ([], False),
    ]


def test_lower_containment_threshold_matches_windows_with_substituted_words(spark):
    item_words = generate_text(3, 13).split()
    substitutions = [(a, b) for a in range(13) for b in range(a, 13)] + [(0, 5, 9)]
    texts = [
        " ".join(
            "other" if i in positions else word for i, word in enumerate(item_words)
        )
        for positions in substitutions
    ]
    documents = spark.createDataFrame(
        [(doc_id, text, None) for doc_id, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    benchmark = spark.createDataFrame(
        [(5, " ".join(item_words))], "item_id long, text string"
    )

    rows = (
        blocklists.find_contamination(documents, benchmark, min_containment=0.8)
        .orderBy("document.doc_id")
        .collect()
    )
    assert [row.contaminated for row in rows] == [
        len(positions) <= 2 for positions in substitutions
    ]


def test_large_templated_benchmark_keeps_corpus_shuffle_small(scattered, monkeypatch):
    shared_prefix = generate_text(4, 20).split()
    items = [
        (
            item_id,
            " ".join(
                [*shared_prefix, *(f"w{item_id}x{position}" for position in range(5))]
            ),
        )
        for item_id in range(20_000)
    ]
    texts = [generate_text(seed, 500) for seed in range(10, 210)] + [
        " ".join(shared_prefix * 50)
    ]
    documents = scattered.createDataFrame(
        [(doc_id, text, None) for doc_id, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    scratch_tables = {}
    original_write = blocklists.write_scratch
    monkeypatch.setattr(
        blocklists,
        "write_scratch",
        lambda rows, job: scratch_tables.setdefault(job, original_write(rows, job)),
    )
    monkeypatch.setattr(blocklists, "MAX_BROADCAST_ROWS", 0)

    result = blocklists.find_contamination(
        documents, scattered.createDataFrame(items, "item_id long, text string")
    )
    hits = result.select(
        "document.doc_id", size("hit_positions"), size("item_ids")
    ).filter("contaminated")
    assert hits.collect() == [(200, 1000, 20_000)]
    # Of 101,000 words, few besides the copied ones pass the filter, and each position is stored once, not once per item.
    assert scratch_tables["shingle_occurrences"].count() < 1500
    assert (
        scratch_tables["candidates"].count()
        == scratch_tables["matches"].count()
        == 50 * 8
    )
