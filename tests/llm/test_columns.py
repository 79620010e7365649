"""Tests for URL host and domain extraction. All URLs are synthetic."""

from idlewatch.llm.columns import extract_domain, extract_host
from tests.helpers import collect_tuples
from tests.llm.corpora import table


def test_extract_domain_handles_country_code_second_level_domains(spark):
    expected_domains = {
        "https://www.Example.co.uk/news/": "example.co.uk",
        "sample.co.uk": "sample.co.uk",
        "http://a.b.example.gob.cl:8080/": "example.gob.cl",
        "blog.example.com": "example.com",
        "www.taco.es": "taco.es",
        "co.uk": "co.uk",
        "books": None,
        None: None,
    }
    urls_df = table(spark, [(url,) for url in expected_domains], "url string")
    assert (
        dict(collect_tuples(urls_df, "url", extract_domain(extract_host("url"))))
        == expected_domains
    )
