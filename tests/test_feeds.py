"""Feed documents in three dialects, odd bodies, messages, records and envelopes."""

import datetime as dt
import json

import pyarrow as pa
import pytest
from tidewire.schemas import FEED_FETCH
from tidewire.sources.http import HttpStatusError, post_envelopes

# Made-up feed documents for the test: the same two entries in each dialect.
RSS2 = b"""<?xml version="1.0" encoding="UTF-8"?>
<rss version="2.0"><channel><title>x</title>
<item><title><![CDATA[Caf\xc3\xa9 &amp; more]]></title><link>https://x.example/a?x=1&y=2</link>
<guid isPermaLink="false">g-1</guid><pubDate>Sat, 4 Jul 2026 10:00:00 +0200</pubDate>
<description>&lt;p&gt;Hello&nbsp;world&lt;/p&gt;</description></item>
<item><title> Second &amp;amp; </title><guid>https://x.example/b</guid><pubDate>junk</pubDate><description></description></item>
</channel></rss>"""

ATOM = b"""<?xml version="1.0" encoding="UTF-8"?>
<feed xmlns="http://www.w3.org/2005/Atom"><title>x</title>
<entry><title><![CDATA[Caf\xc3\xa9 &amp; more]]></title><link rel="enclosure" href="https://x.example/a.mp3"/>
<link href="https://x.example/a?x=1&y=2"/><id>g-1</id><published>2026-07-04T08:00:00Z</published>
<updated>2026-07-05T00:00:00Z</updated><summary>&lt;p&gt;Hello&nbsp;world&lt;/p&gt;</summary></entry>
<entry><title> Second &amp;amp; </title><link rel="alternate" href="https://x.example/b"/><id>https://x.example/b</id>
<updated>junk</updated><content></content></entry>
</feed>"""

RSS1 = b"""<?xml version="1.0" encoding="UTF-8"?>
<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns="http://purl.org/rss/1.0/"
 xmlns:dc="http://purl.org/dc/elements/1.1/"><channel rdf:about="https://x.example/rss"><title>x</title></channel>
<item rdf:about="g-1"><title><![CDATA[Caf\xc3\xa9 &amp; more]]></title><link>https://x.example/a?x=1&y=2</link>
<dc:date>2026-07-04T10:00:00+02:00</dc:date><description>&lt;p&gt;Hello&nbsp;world&lt;/p&gt;</description></item>
<item rdf:about="https://x.example/b"><title> Second &amp;amp; </title><link>https://x.example/b</link><description></description></item>
</rdf:RDF>"""

LATIN1 = b'<?xml version="1.0" encoding="ISO-8859-1"?><rss version="2.0"><channel><item><title>Caf\xe9</title></item></channel></rss>'
CUT_OFF = RSS2[:200]
HTML_PAGE = b"<html><body>Service unavailable</body></html>"


def _fetches(spark):
    t = dt.datetime(2026, 3, 1, 12)
    rows = [(1, "https://www.feeds.x.example/rss", t, 1, 200, None, bytearray(RSS2)),
            (2, "https://x.example/atom", t, 2, 200, None, bytearray(ATOM)),
            (3, "https://x.example/rdf", t, 1, 200, None, bytearray(RSS1)),
            (4, "https://x.example/rdf", t, 4, 500, "HTTP 500", None),
            (5, "https://x.example/rdf", t, 1, 200, None, bytearray(HTML_PAGE))]
    return spark.createDataFrame(rows, FEED_FETCH)


def test_retries_wait_exponentially_and_report_the_last_error():
    from tidewire.sources.http import HttpStatusError, RetryPolicy, fetch_with_retries

    waits = []
    calls = iter([ConnectionError("reset"), HttpStatusError(503), (200, b"<rss/>")])

    def get(url, timeout):
        step = next(calls)
        if isinstance(step, Exception):
            raise step
        return step

    assert fetch_with_retries(get, "u", RetryPolicy(), waits.append) == (200, None, b"<rss/>", 3)
    assert waits == [1.0, 2.0]

    waits.clear()

    def always_404(url, timeout):
        raise HttpStatusError(404)

    assert fetch_with_retries(always_404, "u", RetryPolicy(), waits.append) == (404, "HTTP 404", None, 4)
    assert waits == [1.0, 2.0, 4.0]
    assert RetryPolicy().wait(10) == 30.0


def test_envelopes_are_posted_with_the_key_and_failures_raise(spark, tmp_path):
    # Made-up key, and a transport that writes what it is sent to files.
    folder = str(tmp_path)

    class Recorder:
        def __init__(self, status=200):
            self.status = status

        def post(self, url, headers, body, timeout):
            if self.status != 200:
                raise HttpStatusError(self.status)
            with open(f"{folder}/{json.loads(body)['n']}", "w") as file:
                file.write(f"{url} {headers['Authorization']}")
            return 200

    envelopes = spark.createDataFrame(
        [(n, "https://broker.example/t", "application/json", json.dumps({"n": n})) for n in range(3)],
        "fetch_id long, url string, content_type string, body string")
    post_envelopes(envelopes, "made-up-key", Recorder)
    assert [(tmp_path / str(n)).read_text() for n in range(3)] == ["https://broker.example/t Bearer made-up-key"] * 3
    with pytest.raises(Exception, match="undelivered"):
        post_envelopes(envelopes, "made-up-key", lambda: Recorder(404))
