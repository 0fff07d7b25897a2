"""Feed digest on entries built here."""

from schoolstats.operators.feeds import feed_digest


def test_first_two_entries_with_label_link_and_summary(spark):
    # Made-up feed entries for the test.
    links = [("self", "http://a/self"), ("alternate", "http://a/1"), ("alternate", "http://a/2")]
    rows = [(1, 3, "third", "<p>c</p>", "2024-03-05T10:00:00Z", links),
            (1, 1, "first", "<style>p{}</style><!-- > --><p>Hello <b>world</b></p>" + "x" * 200, "2024-03-05T10:00:00Z", links),
            (1, 2, "second", "plain", "2023-12-31T00:00:00Z", [("alternate", "http://b")]),
            (2, 7, "only", "<div>", "2025-09-01T00:00:00Z", [])]
    entries = spark.createDataFrame(
        rows, "feed_id long, entry_pos long, title string, content string, published string, "
              "links array<struct<rel:string,href:string>>")
    got = {(r["feed_id"], r["position"]): r for r in feed_digest(entries).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1)}
    first = got[(1, 1)]
    assert first["title"] == "first" and first["link"] == "http://a/1"
    assert first["date_label"] == "Mar 05,2024"
    assert first["summary"] == ("Hello world" + "x" * 200)[:100]
    assert got[(1, 2)]["date_label"] == "Dec 31,2023"
    assert got[(2, 1)]["link"] is None and got[(2, 1)]["summary"] == ""
