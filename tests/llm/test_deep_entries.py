"""URL list entries of any depth. All addresses are made up for the tests."""

from tallyhouse.llm.url_lists import judge_captures


def test_deep_paths_and_long_parent_domains_match(spark):
    entries = ["ok.example/a/b/c/d", "g.f.e.d.c.b.example"]
    changes = spark.createDataFrame(
        [("spam", e, "2024-01-01", True) for e in entries], "list string, entry string, changed_at string, active boolean"
    )
    urls = {
        "https://ok.example/a/b/c/d/e.html": [entries[0]],
        "https://ok.example/a/b/c": [],
        "https://i.h.g.f.e.d.c.b.example/": [entries[1]],
        "https://f.e.d.c.b.example/": [],
    }
    captures = spark.createDataFrame([(u, "2024-02-01") for u in urls], "url string, fetched_at string")
    got = {r["url"]: [m["entry"] for m in r["matches"]] for r in judge_captures(captures, changes).collect()}
    assert got == urls
